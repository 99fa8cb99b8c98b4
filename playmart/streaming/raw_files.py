"""Run a record-based stream directly on the raw JSON files produced by the app."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.plans.staging import rejected
from playmart.schemas import (
    ARRIVAL_COLUMNS,
    LOG_RECORDS,
    QUARANTINE,
    SONG_RECORDS,
    TEXT,
    Table,
    struct,
)
from playmart.sources.json_lines import parse_events, parse_songs
from playmart.sources.lines import (
    located,
    assign_line_numbers,
    filter_record_lines,
    with_sequence_number,
)
from playmart.storage.scratch import cached
from playmart.storage.tables import CommitMarker
from playmart.storage.warehouse import Warehouse
from playmart.streaming.runner import Stream


def get_quarantine_table(stream: Stream) -> Table:
    """Return a stream's quarantine table. Each has its own because streams run concurrently."""
    return Table(f"{stream.name}_quarantine", QUARANTINE.schema, QUARANTINE.key)


def with_json_source(stream: Stream) -> Stream:
    """Return a stream that updates the same tables from raw JSON files instead of Parquet records.

    Each parsed batch is cached so it is parsed only once. Lines that are malformed or contain a
    mistyped number are quarantined.
    """
    if stream.schema == SONG_RECORDS:
        source, parse = "songs", parse_songs
    elif set(stream.schema.names) <= set(LOG_RECORDS.names):
        source, parse = "logs", parse_events
    else:
        raise ValueError(f"{stream.name} reads lines, not records")

    def process_batch(
        warehouse: Warehouse, lines: DataFrame, batch: CommitMarker
    ) -> None:
        parse_error = F.col("damage")
        parsed = parse(
            filter_record_lines(assign_line_numbers(with_sequence_number(lines)))
        ).select(
            *ARRIVAL_COLUMNS,
            *(name for name in stream.schema.names if name not in ARRIVAL_COLUMNS),
            parse_error.alias("reason"),
            F.when(parse_error.isNotNull(), F.col("line")).alias("record"),
        )
        with cached(parsed):
            rejected_lines = rejected(parsed, source).hint("rebalance")
            warehouse.append(get_quarantine_table(stream), rejected_lines, once=batch)
            valid_records = parsed.filter(F.isnull("reason")).select(
                stream.schema.names
            )
            stream.apply(warehouse, stream.prepare(valid_records), batch)

    return Stream(
        f"{stream.name}_json",
        struct(value=TEXT),
        process_batch,
        located,
        file_format="text",
    )
