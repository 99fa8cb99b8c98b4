-- Requests, users and errors per app, version and platform.
WITH agents AS (
    SELECT replace(user_agent, '"', '') AS agent, status,
           if(regexp_full_match(user_id, '[0-9]{1,18}'), try_cast(user_id AS BIGINT), NULL) AS id,
           if(contains(agent, '/'), agent[instr(agent, '/') + 1:], NULL) AS after_slash,
           if(contains(agent, '('), agent[instr(agent, '(') + 1:], NULL) AS after_bracket
    FROM log_records
)
SELECT if(after_slash IS NULL, NULL, nullif(trim(split_part(agent, '/', 1), ' '), '')) AS app,
       nullif(regexp_extract(after_slash, '^[0-9]+'), '') AS version,
       nullif(trim(split_part(split_part(after_bracket, ';', 1), ')', 1), ' '), '') AS platform,
       count(*) AS requests, count(DISTINCT nullif(id, 0)) AS users,
       count(*) FILTER (status >= 400) AS errors, errors / requests AS error_rate
FROM agents
GROUP BY 1, 2, 3
