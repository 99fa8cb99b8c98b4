"""Schemas for input records and warehouse tables."""

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def subset(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named columns."""
    return StructType([schema[name] for name in names])


# Partition column for date-partitioned tables.
DATE_COLUMN = "event_date"

# A task needs about 100 MB of memory to sort this many events.
EVENTS_PER_TASK = 250_000


@dataclass(frozen=True)
class Table:
    """A warehouse table. With `dated_by`, it is stored in one folder per date of that column.

    With `rows_per_task`, no file has more rows than that, and a scan gives each file its own task.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    rows_per_task: int | None = field(default=None, compare=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """Column names, excluding the source file and line metadata."""
        return [name for name in self.columns if name not in ARRIVAL_COLUMNS]

    def with_columns(self, **columns: DataType) -> "Table":
        """Return a copy with extra columns, which read as null in rows written without them."""
        return replace(self, schema=StructType([*self.schema, *struct(**columns)]))


# Every input row records its source file and line number. Sorting by these in ascending order
# gives the arrival order, which defines "first" and "last" throughout the library.
ARRIVAL_COLUMNS = ("file_path", "line_no")
ARRIVAL_TYPES = {"file_path": TEXT, "line_no": BIGINT}

LINES = struct(**ARRIVAL_TYPES, line=TEXT)

SONG_RECORDS = struct(
    **ARRIVAL_TYPES,
    num_songs=INT,
    artist_id=TEXT,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
    artist_location=TEXT,
    artist_name=TEXT,
    song_id=TEXT,
    title=TEXT,
    duration=DOUBLE,
    year=INT,
)

LOG_RECORDS = struct(
    **ARRIVAL_TYPES,
    artist=TEXT,
    auth=TEXT,
    first_name=TEXT,
    gender=TEXT,
    item_in_session=INT,
    last_name=TEXT,
    length=DOUBLE,
    level=TEXT,
    location=TEXT,
    method=TEXT,
    page=TEXT,
    registration=DOUBLE,
    session_id=BIGINT,
    song=TEXT,
    status=INT,
    ts=BIGINT,
    user_agent=TEXT,
    user_id=TEXT,
)

RECORD_CORRECTIONS = struct(
    correction_id=BIGINT, source=TEXT, **ARRIVAL_TYPES, column_name=TEXT, new_value=TEXT
)

# Maximum input string lengths in code points, excluding trailing spaces.
SONG_TEXT_LIMITS = {
    "song_id": 64,
    "title": 256,
    "artist_id": 64,
    "artist_name": 256,
    "artist_location": 256,
}
EVENT_TEXT_LIMITS = {"level": 32, "first_name": 64, "last_name": 64, "gender": 1}

STAGING_SONGS = Table(
    "staging_songs",
    struct(
        **ARRIVAL_TYPES,
        song_id=TEXT,
        title=TEXT,
        artist_id=TEXT,
        year=INT,
        duration=DOUBLE,
        name=TEXT,
        location=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
)

STAGING_EVENTS = Table(
    "staging_events",
    struct(
        **ARRIVAL_TYPES,
        start_time=TIMESTAMP,
        user_id=BIGINT,
        level=TEXT,
        session_id=BIGINT,
        location=TEXT,
        user_agent=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        song=TEXT,
        artist=TEXT,
        length=DOUBLE,
    ),
    rows_per_task=EVENTS_PER_TASK,
)

ARTISTS = Table(
    "artists",
    struct(artist_id=TEXT, name=TEXT, location=TEXT, latitude=DOUBLE, longitude=DOUBLE),
    key=("artist_id",),
)

SONGS = Table(
    "songs",
    struct(song_id=TEXT, title=TEXT, artist_id=TEXT, year=INT, duration=DOUBLE),
    key=("song_id",),
)

TIME = Table(
    "time",
    struct(
        start_time=TIMESTAMP,
        hour=INT,
        day=INT,
        week=INT,
        month=INT,
        year=INT,
        weekday=INT,
    ),
    key=("start_time",),
    dated_by="start_time",
)

USERS = Table(
    "users",
    struct(user_id=BIGINT, first_name=TEXT, last_name=TEXT, gender=TEXT, level=TEXT),
    key=("user_id",),
)

# Song title and artist name are denormalized into the fact table so that plays with no catalog
# match still count in the charts.
SONGPLAYS = Table(
    "songplays",
    struct(
        start_time=TIMESTAMP,
        user_id=BIGINT,
        level=TEXT,
        song_id=TEXT,
        artist_id=TEXT,
        session_id=BIGINT,
        location=TEXT,
        user_agent=TEXT,
        song=TEXT,
        artist=TEXT,
    ),
    key=("start_time", "user_id"),
    dated_by="start_time",
)

QUARANTINE = Table(
    "quarantine",
    struct(source=TEXT, **ARRIVAL_TYPES, reason=TEXT, record=TEXT),
    key=("source", *ARRIVAL_COLUMNS, "reason"),
)

# In load order: each table comes after the tables it references.
DIMENSIONS = (ARTISTS, SONGS, TIME, USERS)
STAR_TABLES = (*DIMENSIONS, SONGPLAYS)
WAREHOUSE_TABLES = (STAGING_SONGS, STAGING_EVENTS, *STAR_TABLES)

# (child, parent) pairs. Each foreign key column has the same name as the parent's primary key.
FOREIGN_KEYS = (
    (SONGPLAYS, USERS),
    (SONGPLAYS, SONGS),
    (SONGPLAYS, ARTISTS),
    (SONGS, ARTISTS),
)
