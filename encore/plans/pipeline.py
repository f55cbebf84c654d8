"""The refresh pipeline: reset the tables, stage both raw datasets, then derive the fact and
the four dimensions, one stored table at a time.

``run_etl`` appends, exactly like the source warehouse's loads: running it twice without a reset
doubles the staging tables, and the inserts then read everything that is stored. Each step is
one Spark job that either commits entirely or not at all; a failed step leaves earlier tables
filled. ``rebuild_model`` instead rebuilds the five model tables from stored staging and swaps
them in only after all five were written.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators import model, reports
from encore.plans.warehouse import Warehouse, stored
from encore.schemas import (ALL_TABLES, ARTIST, BY_NAME, MODEL_TABLES, SONG, SONGPLAY,
                            STAGING_EVENTS, STAGING_SONGS, TIME, USERS, TableSpec)
from encore.sources import jsonload, raw

TABLE_ORDER = [t.name for t in ALL_TABLES]
MODEL_ORDER = [t.name for t in MODEL_TABLES]


def load(wh: Warehouse, spec: TableSpec, lines: DataFrame, load_time: _dt.datetime,
         paths: Sequence[str] | None = None) -> DataFrame:
    """Append the accepted records of ``lines`` to a staging table and its rejects to the load-error
    table. Lines are parsed once; returns the stored parse (see ``jsonload.parse_once``)."""
    parsed = jsonload.parse_once(lines, spec, paths)
    load_parsed(wh, spec, parsed, load_time)
    return parsed


def load_parsed(wh: Warehouse, spec: TableSpec, parsed: DataFrame, load_time: _dt.datetime) -> None:
    """``load`` of lines that ``jsonload.parse_once`` has parsed, maybe for several warehouses."""
    wh.append_rejects(jsonload.reject_log(parsed, load_time))
    wh.append(spec, jsonload.accepted_rows(parsed, spec))


def stage(wh: Warehouse, log_lines: DataFrame, song_lines: DataFrame, load_time: _dt.datetime,
          log_paths: Sequence[str] | None = None, song_paths: Sequence[str] | None = None,
          quarantine: bool = True) -> None:
    """Append both staging loads; with quarantine, rejects go to the load-error table."""
    for spec, lines, paths in ((STAGING_EVENTS, log_lines, log_paths),
                               (STAGING_SONGS, song_lines, song_paths)):
        if quarantine:
            load(wh, spec, lines, load_time, paths)
        else:
            wh.append(spec, jsonload.load_records(lines, spec, paths))


def load_from_storage(wh: Warehouse, datasets: dict[str, tuple[str, str]],
                      load_time: _dt.datetime) -> DataFrame:
    """Append files in storage to staging tables, given only addresses: by table name, a prefix that
    the addresses of its files share, and its mapping document. Returns table_name, rows_loaded and
    lines_rejected (each line once, however many faults it has)."""
    counts = []
    mappings = {name: raw.mapping_document(wh.spark, document)
                for name, (_, document) in datasets.items()}
    for name, (prefix, _) in datasets.items():
        parsed = load(wh, BY_NAME[name], raw.read_prefix(wh.spark, prefix), load_time, mappings[name])
        bad = F.size("_errors") > 0
        counts.append(parsed.agg(F.count_if(~bad).alias("rows_loaded"),
                                 F.count_if(bad).alias("lines_rejected"))
                      .select(F.lit(name).alias("table_name"), "rows_loaded", "lines_rejected"))
    return reduce(DataFrame.unionByName, counts)


def _numbered_facts(events: DataFrame, songs: DataFrame, first_id: int) -> DataFrame:
    """The facts, matched and stored before they are numbered, as that reads them twice."""
    return model.number_plays(stored(model.fact_rows(events, songs), "facts"), first_id)


def insert_model(wh: Warehouse) -> None:
    """Append songplay, users, song, artist and time from everything stored in staging; fact
    ids continue after the stored maximum, and time reads the stored fact table."""
    events, songs = wh.table(STAGING_EVENTS.name), wh.table(STAGING_SONGS.name)
    top = wh.max_value(SONGPLAY.name, "songplay_id")
    first_id = 0 if top is None else top + 1
    wh.append(SONGPLAY, _numbered_facts(events, songs, first_id))
    wh.append(USERS, model.build_users(events))
    wh.append(SONG, model.build_song(songs))
    wh.append(ARTIST, model.build_artist(songs))
    wh.append(TIME, model.build_time(wh.table(SONGPLAY.name)))


def run_etl(wh: Warehouse, log_lines: DataFrame, song_lines: DataFrame,
            load_time: _dt.datetime, log_paths: Sequence[str] | None = None,
            song_paths: Sequence[str] | None = None, quarantine: bool = True) -> DataFrame:
    """Append both loads, then the five model inserts, to the existing tables."""
    stage(wh, log_lines, song_lines, load_time, log_paths, song_paths, quarantine)
    insert_model(wh)
    return wh.row_counts(TABLE_ORDER)


def full_refresh(wh: Warehouse, log_lines: DataFrame, song_lines: DataFrame,
                 load_time: _dt.datetime, **kw) -> DataFrame:
    """Reset all seven tables, then run the pipeline once."""
    wh.reset_tables()
    return run_etl(wh, log_lines, song_lines, load_time, **kw)


def rebuild_model(wh: Warehouse) -> DataFrame:
    """Rebuild the five model tables from stored staging, which stays untouched.

    All five are written under side names first (time from the new fact table); only when
    every write succeeded are they swapped in, so a failure leaves the previous model intact.
    """
    wh.finish_replacing()
    events, songs = wh.table(STAGING_EVENTS.name), wh.table(STAGING_SONGS.name)
    written = {}
    written[SONGPLAY.name] = wh.write_next(SONGPLAY, _numbered_facts(events, songs, 0))
    written[USERS.name] = wh.write_next(USERS, model.build_users(events))
    written[SONG.name] = wh.write_next(SONG, model.build_song(songs))
    written[ARTIST.name] = wh.write_next(ARTIST, model.build_artist(songs))
    written[TIME.name] = wh.write_next(TIME, model.build_time(wh.table(written[SONGPLAY.name])))
    wh.replace_together(written)
    return wh.row_counts(MODEL_ORDER)


def analytic_checks(wh: Warehouse) -> dict[str, DataFrame]:
    """The check run over stored tables: the play report, the row-count audit and a full
    scan of the fact table."""
    t = wh.table
    return {
        "song_play_report": reports.song_play_report(t("songplay"), t("artist"), t("song")),
        "table_counts": reports.table_counts(t("songplay"), t("time"), t("artist"), t("users"),
                                             t("song")),
        "songplay": t("songplay"),
    }
