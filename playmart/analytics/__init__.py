"""Reports and analyses of listeners, sessions, subscriptions, songs and artists."""
