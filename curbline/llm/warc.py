"""Read and write WARC web archives in parallel on any file system that Spark supports.

A task that starts mid-archive cannot distinguish a real record from one embedded in a page's payload. Every line that
starts with the WARC magic bytes is therefore only a candidate boundary, with a pointer to the offset where its
successor should start. The real records are the candidates reachable through these pointers from the start of the
file. To recover a corrupt file, a candidate with no valid successor may point to the next candidate instead. Only gzip
compression runs in Python.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.llm import skew, warc_files
from curbline.llm.runtime import Workspace, checkpoint
from curbline.operators.lookup import broadcast_if_small
from curbline.session import get_shuffle_partitions

MIN_REVISIT_BYTES = 100
NO_URL = "about:blank"
ON_DAMAGE = ("raise", "stop", "skip")

# Defined by the WARC standard, ISO 28500.
_MAGIC = "WARC/1."
_LINE_END = "\r\n"
_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The separator's first byte occurs only once: the line reader can miss a self-overlapping one at a buffer boundary.
_SEPARATOR = f"\n{_MAGIC}"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BROADCAST_ROWS = 200_000
_COPIES_PER_ROW = 10_000
_COPIES_PER_SHARE = 500
_SPLIT = ["file", "split"]


class CorruptArchiveError(ValueError):
    """Raised when the chain of records from the start of a file does not end exactly at EOF."""


def _find_first_occurrences(identities: DataFrame) -> DataFrame:
    """Return the ``first`` page for each duplicated payload, with a generated record ID for that page."""
    identity_counts = identities.groupBy("digest", "identity").count()
    digest_groups = identity_counts.groupBy("digest").agg(
        F.min(F.struct("identity", "count")).alias("first"),
        F.sum("count").alias("count"),
    )
    return digest_groups.filter(F.col("count") > 1).select(
        "digest", "first", F.expr("uuid()").alias("original")
    )


def _mark_revisits(duplicates: DataFrame) -> DataFrame:
    """Flag all but one of each payload's duplicate rows as ``revisit``, without shuffling them to a single task."""
    first_values = (
        F.first(name).alias(name) for name in duplicates.columns if name != "digest"
    )
    last_index = F.col("first.count") - 1
    chunk_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_ROW)))
    chunks = (
        duplicates.groupBy("digest")
        .agg(*first_values)
        .withColumn("start", chunk_starts)
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(duplicates.sparkSession), "digest", "start"
    )
    copy_indices = F.sequence(
        "start", F.least(F.col("start") + _COPIES_PER_ROW - 1, last_index)
    )
    copies = repartitioned.withColumn("copy", F.explode(copy_indices))
    return copies.select(*duplicates.columns, (F.col("copy") > 0).alias("revisit"))


def _format_record(captured_at: datetime) -> Column:
    """Serialise a WARC record without its trailing blank line, omitting null header fields."""
    is_revisit = F.col("revisit")
    original_id = F.col("original")
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit(NO_URL))
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))

    def format_urn(uuid: Column) -> Column:
        return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))

    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    block = F.concat(
        F.lit(_HTTP_HEAD),
        F.octet_length("payload").cast("string"),
        F.lit(_BLANK_LINE),
        body,
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_urn(
            F.coalesce(F.when(~is_revisit, original_id), F.expr("uuid()"))
        ),
        "WARC-Date": F.lit(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, format_urn(original_id)),
        "Page-ID": F.col("identity.page_id"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws(_LINE_END, F.lit(f"{_MAGIC}1"), *header_lines),
        F.lit(_BLANK_LINE),
        block,
    )


def write(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    compression: str = "none",
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory, with one archive per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is stored as a response,
    and the others become revisits that refer to it. Null IDs sort last, and only one of a set of duplicate rows is the
    response. Null HTML becomes an empty payload, and binary HTML is stored unchanged. A null or empty URL becomes
    ``about:blank``, and whitespace in a URL is percent-encoded. ``compression="gzip"`` compresses each record
    separately.

    Spark commits the files, so task retries do not duplicate records. Payloads are only shuffled when there are too
    many duplicated digests to broadcast.
    """
    warc_files.check_target(pages.sparkSession, path, compression)
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    page_id = F.col("page_id").cast("long")
    url = F.col("url").cast("string")
    identity = F.struct(
        page_id.isNull().alias("nameless"),
        page_id.alias("page_id"),
        F.md5(url).alias("url"),
    )
    rows = pages.select(
        identity.alias("identity"),
        url.alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    with Workspace() as ws:
        identities = ws.store(
            rows.filter(F.octet_length("payload") >= min_revisit_bytes).select(
                "digest", "identity"
            )
        )
        originals = ws.store(_find_first_occurrences(identities))
        if originals.count() <= _BROADCAST_ROWS:
            rows = rows.join(F.broadcast(originals), "digest", "left")
        else:
            rows = skew.skew_join(
                rows,
                originals,
                ["digest"],
                "left",
                skew.find_hot_keys(identities, ["digest"]),
            )
        is_first = F.col("identity").eqNullSafe(F.col("first.identity"))
        has_ties = F.col("first.count") > 1
        flagged = rows.withColumn("revisit", F.col("original").isNotNull() & ~is_first)
        if not originals.filter(has_ties).isEmpty():
            flagged = flagged.filter(~(is_first & has_ties)).union(
                _mark_revisits(rows.filter(is_first & has_ties))
            )
        records = flagged.select(
            _format_record(captured_at or datetime.now(timezone.utc)).alias("record")
        )
        warc_files.write_archives(records, path, compression)


def _extract_header(message: Column) -> Column:
    """Return the text before the first blank line, whose last byte is not matched as it may be part of a separator."""
    return F.substring_index(message, _BLANK_LINE[:-1], 1)


def _extract_header_field(name: str, header: Column | str = "header") -> Column:
    """Extract a header field's value, matching its name case-insensitively."""
    value = F.regexp_extract(
        header, rf"(?i)\r\n{name}:[ \t]*([^\r]*(?:\r\n[ \t][^\r]*)*+)", 1
    )
    return F.nullif(F.trim(F.regexp_replace(value, r"\r\n[ \t]+", " ")), F.lit(""))


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read the bytes between consecutive candidates. Spark's text reader splits large files and never decodes them."""
    return spark.read.text(path, lineSep=_SEPARATOR).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.unhex(F.sha2("value", 256)).alias("digest"),
        "value",
    )


def _with_split_aggregates(
    rows: DataFrame, value: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Add the aggregate of ``value`` over a file's preceding splits (``earlier``) and all its splits (``overall``).

    Rows are pre-aggregated per split, so no task processes a whole file.
    """
    totals = rows.groupBy(*_SPLIT).agg(agg_func(value).alias(value))
    file_window = Window.partitionBy("file")
    preceding = agg_func(value).over(
        file_window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    )
    split_aggs = totals.select(
        *_SPLIT,
        preceding.alias("earlier"),
        agg_func(value).over(file_window).alias("overall"),
    )
    return rows.join(split_aggs, _SPLIT)


def _candidates(ws: Workspace, fragments: DataFrame) -> DataFrame:
    """Compute each candidate's ``offset``, its declared ``successor`` and the offset of the ``following`` candidate.

    Within a split, candidates that each point to the next one form a ``run``, identified by its first offset.
    """
    header_bytes = F.octet_length("header")
    value_bytes = F.octet_length("value").cast("long")
    content_bytes = F.regexp_extract(
        _extract_header_field("Content-Length"), r"^\d{1,18}$", 0
    ).try_cast("long")
    scanned = fragments.withColumn("header", _extract_header(F.col("value"))).select(
        *_SPLIT,
        "digest",
        F.monotonically_increasing_id().alias("order"),
        (value_bytes + len(_SEPARATOR)).alias("size"),
        F.when(
            header_bytes < value_bytes,
            header_bytes + content_bytes + 2 * len(_BLANK_LINE),
        ).alias("claimed"),
        F.col("value").startswith(_MAGIC).alias("has_magic"),
    )
    scanned = ws.store(scanned)

    # The separator consumes the magic bytes, so a fragment starts after them. Only a file's first fragment keeps them.
    preceding = (
        Window.partitionBy(*_SPLIT)
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_position = F.coalesce("earlier", F.lit(0))
    position = F.col("position")
    file_end = F.col("overall") - len(_SEPARATOR)
    with_offsets = (
        _with_split_aggregates(scanned, "size", F.sum)
        .withColumn(
            "position",
            split_position + F.coalesce(F.sum("size").over(preceding), F.lit(0)),
        )
        .withColumns(
            {
                "offset": F.greatest(position - len(_MAGIC), F.lit(0)),
                "following": F.least(position + F.col("size") - len(_MAGIC), file_end),
                "successor": F.when(
                    (position > 0) | F.col("has_magic"), position + F.col("claimed")
                ),
            }
        )
    )
    run_start = F.max(
        F.when(~F.col("successor").eqNullSafe(F.col("following")), F.col("following"))
    ).over(preceding)
    run_id = F.coalesce(run_start, F.greatest(split_position - len(_MAGIC), F.lit(0)))
    columns = (
        "digest",
        "offset",
        "following",
        "successor",
        run_id.alias("run"),
        file_end.alias("file_end"),
    )
    return ws.store(with_offsets.select(*_SPLIT, *columns), replacing=scanned)


def _find_run_exits(candidates: DataFrame, resume: bool) -> DataFrame:
    """Find the ``target`` run, if any, that each run points to, and the ``entry`` offset into it.

    ``broken`` is the offset of the run's last candidate if it ends at neither another candidate nor EOF. With
    ``resume``, such a run points to the next run instead.
    """
    last_candidate = F.max(
        F.struct("offset", "successor", "following", "file_end")
    ).alias("last")
    run_ends = (
        candidates.groupBy("file", "run")
        .agg(last_candidate)
        .select("file", "run", "last.*")
    )
    entries = candidates.select(
        "file", F.col("offset").alias("entry"), F.col("run").alias("target")
    )
    # Give candidates without a length unique negative offsets, as null join keys would all go to one task.
    pointers = run_ends.withColumn(
        "entry", F.coalesce("successor", -1 - F.col("offset"))
    )
    is_valid = F.col("target").isNotNull() | (F.col("entry") == F.col("file_end"))
    resume_offset = F.when(
        F.lit(resume) & ~is_valid & (F.col("following") < F.col("file_end")),
        F.col("following"),
    )
    return pointers.join(entries, ["file", "entry"], "left").select(
        "file",
        "run",
        F.coalesce(resume_offset, "target").alias("target"),
        F.coalesce(resume_offset, "entry").alias("entry"),
        F.when(~is_valid, F.col("offset")).alias("broken"),
    )


def _find_reachable_runs(ws: Workspace, exits: DataFrame) -> DataFrame:
    """Find the runs reachable from the start of each file, with the ``entry`` offset into each.

    Uses pointer doubling: each iteration follows the pointers from all runs reached so far, then doubles their span.
    """
    pointers = ws.store(exits.filter(F.col("target").isNotNull()).drop("broken"))
    reachable = ws.store(
        exits.filter(F.col("run") == 0).select(
            "file", "run", F.col("run").alias("entry")
        )
    )
    while pointer_count := pointers.count():
        next_runs = (
            reachable.drop("entry")
            .join(pointers, ["file", "run"])
            .select("file", "target", "entry")
        )
        reachable = ws.store(
            reachable.union(next_runs), pointer_count, replacing=reachable
        )
        first_hop = pointers.select(
            "file", F.col("run").alias("origin"), F.col("target").alias("run")
        )
        doubled = (
            first_hop.join(pointers, ["file", "run"])
            .drop("run")
            .withColumnRenamed("origin", "run")
        )
        pointers = ws.store(doubled, pointer_count, replacing=pointers)
    return reachable


def _verify(ws: Workspace, fragments: DataFrame, resume: bool) -> DataFrame:
    """Return each candidate with its enclosing ``record`` offset and whether that record is valid (``sound``)."""
    candidates = _candidates(ws, fragments)
    join_keys = ["file", "run"]
    exits = ws.store(_find_run_exits(candidates, resume))
    broken_runs = exits.filter(F.col("broken").isNotNull()).select(*join_keys, "broken")
    joined = candidates.join(_find_reachable_runs(ws, exits), join_keys, "left").join(
        broken_runs, join_keys, "left"
    )
    valid = ~F.col("offset").eqNullSafe(F.col("broken"))
    start = F.when(
        F.col("offset") >= F.col("entry"),
        F.struct(F.col("offset").alias("record"), valid.alias("sound")),
    )
    marked = ws.store(joined.withColumn("start", start), replacing=candidates)
    enclosing_record = F.coalesce(
        F.max("start").over(Window.partitionBy(*_SPLIT).orderBy("offset")), "earlier"
    )
    assigned = _with_split_aggregates(marked, "start", F.max).withColumn(
        "holder", enclosing_record
    )
    return ws.store(
        assigned.select(
            "file", "digest", "offset", "following", "successor", "holder.*"
        ),
        replacing=marked,
    )


def find_record_boundaries(
    spark: SparkSession, path: str, resume: bool = False
) -> DataFrame:
    """Return the ``file``, ``offset``, declared ``length`` and ``verdict`` of each candidate record boundary.

    The verdict is ``record``, ``quoted`` (embedded in a record) or ``damaged`` (from the first record with no valid
    successor onwards). With ``resume``, the corrupt range ends at the next candidate that has a valid successor.
    Offsets in a compressed file refer to uncompressed bytes.
    """
    verdict = (
        F.when(~F.col("sound"), "damaged")
        .when(F.col("offset") == F.col("record"), "record")
        .otherwise("quoted")
    )
    length = F.col("successor") - F.col("offset")
    with Workspace() as ws:
        verified = _verify(ws, _read_fragments(spark, path), resume)
        return checkpoint(
            verified.select(
                "file", "offset", length.alias("length"), verdict.alias("verdict")
            )
        )


def _reassemble_records(fragments: DataFrame, verified: DataFrame) -> DataFrame:
    """Return the ``file`` and bytes of each valid record.

    Only records with embedded magic bytes are shuffled for reassembly. Fragments are matched by digest, because a
    second scan may split the files at different offsets.
    """
    keys = ["file", "digest"]
    is_single_fragment = (F.col("offset") == F.col("record")) & F.col(
        "successor"
    ).eqNullSafe(F.col("following"))
    affected = verified.filter(~(F.col("sound") & is_single_fragment)).select(*keys)
    if affected.isEmpty():
        return fragments.select("file", "value")
    affected = broadcast_if_small(checkpoint(affected.distinct()), _BROADCAST_ROWS)
    contents = (
        fragments.join(affected, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.first("value").alias("value"))
    )
    parts = skew.skew_join(
        checkpoint(verified.filter("sound").join(affected, keys, "left_semi")),
        contents,
        keys,
    )
    concatenated = F.concat_ws(
        _SEPARATOR, F.sort_array(F.collect_list(F.struct("offset", "value")))["value"]
    )
    reassembled = (
        parts.groupBy("file", "record").agg(concatenated.alias("value")).drop("record")
    )
    return (
        fragments.join(affected, keys, "left_anti")
        .select("file", "value")
        .union(reassembled)
    )


def read(spark: SparkSession, path: str, on_damage: str = "raise") -> DataFrame:
    """Read records from a file, directory or glob of WARC 1.0 or 1.1 archives, uncompressed or gzipped.

    Each row has ``file``, ``record_type``, ``record_id``, ``url``, ``captured_at``, ``page_id``, ``declared_digest``,
    ``original_id`` (the record a revisit refers to), ``http_status``, ``media_type`` and ``payload`` (the content block
    without HTTP headers). Missing fields are null, and an empty file yields no records. Each record must fit in a
    task's memory. Uncompressed files are split across tasks, while a gzipped file is streamed by a single task.

    A truncated record or an incorrect length raises :class:`CorruptArchiveError`. ``on_damage="stop"`` returns the
    records before it. ``"skip"`` also resumes after every corrupt record; complete records embedded in a corrupt one
    are then returned too, as there is no valid length to distinguish them. Use :func:`find_record_boundaries` to see
    what was dropped.
    """
    if on_damage not in ON_DAMAGE:
        raise ValueError(
            f"on_damage must be one of {', '.join(ON_DAMAGE)}, not {on_damage}"
        )
    fragments = _read_fragments(spark, path)
    with Workspace() as ws:
        verified = _verify(ws, fragments, resume=on_damage == "skip")
        if on_damage == "raise" and (
            corrupt_row := verified.filter(~F.col("sound")).first()
        ):
            raise CorruptArchiveError(
                f"{corrupt_row.file} has no whole record at byte {corrupt_row.record}"
            )
        records = _reassemble_records(fragments, verified).withColumn(
            "header", _extract_header(F.col("value"))
        )

    def extract_body(message: Column, header: Column, length: Column) -> Column:
        return F.substring(
            message.cast("binary"),
            F.octet_length(header) + len(_BLANK_LINE) + 1,
            length,
        )

    block = F.col("block")
    records = records.withColumn(
        "block",
        extract_body(
            F.col("value"),
            F.col("header"),
            _extract_header_field("Content-Length").cast("int"),
        ),
    )
    is_http = F.lower(_extract_header_field("Content-Type")).startswith(
        "application/http"
    )
    http_header = F.when(is_http, _extract_header(block.cast("string")))
    content_type = _extract_header_field(
        "Content-Type", F.coalesce(http_header, "header")
    )
    return records.select(
        "file",
        F.lower(_extract_header_field("WARC-Type")).alias("record_type"),
        _extract_header_field("WARC-Record-ID").alias("record_id"),
        _extract_header_field("WARC-Target-URI").alias("url"),
        _extract_header_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        _extract_header_field("Page-ID").try_cast("long").alias("page_id"),
        _extract_header_field("WARC-Payload-Digest").alias("declared_digest"),
        _extract_header_field("WARC-Refers-To").alias("original_id"),
        F.regexp_extract(http_header, r"^HTTP/[\d.]+ +(\d{3})\b", 1)
        .try_cast("int")
        .alias("http_status"),
        F.lower(F.trim(F.substring_index(content_type, ";", 1))).alias("media_type"),
        F.when(is_http, extract_body(block, http_header, F.length(block)))
        .otherwise(block)
        .alias("payload"),
    )


def resolve_revisits(
    records: DataFrame, copies_per_share: int = _COPIES_PER_SHARE
) -> DataFrame:
    """Return the responses and revisits from :func:`read`, filling each revisit's ``payload`` from its response.

    A revisit with no original record ID is matched by declared digest, and an unmatched revisit gets a null payload.
    Duplicate responses do not duplicate revisits. Each page's revisits are salted into buckets of about
    ``copies_per_share`` rows, and the payload is replicated once per bucket, so no payload is broadcast and no single
    task produces every copy of a page. Other responses are only shuffled when there are too many revisited join keys
    to broadcast.
    """
    responses = records.filter(F.col("record_type") == "response")
    meta_cols = [name for name in records.columns if name != "payload"]
    revisit_cols = F.coalesce("original_id", "declared_digest").alias("name"), F.struct(
        *meta_cols
    ).alias("revisit")
    revisits = checkpoint(
        records.filter(F.col("record_type") == "revisit").select(*revisit_cols)
    )
    keyed = revisits.filter(F.col("name").isNotNull())
    salt_counts = checkpoint(
        keyed.groupBy("name").agg(
            F.ceil(F.count("*") / copies_per_share).alias("shares")
        )
    )

    lookup_keys = F.array_compact(F.array("record_id", "declared_digest"))
    payloads_by_key = responses.select(F.explode(lookup_keys).alias("name"), "payload")
    matched = payloads_by_key.join(
        broadcast_if_small(salt_counts, _BROADCAST_ROWS), "name"
    )
    replicated = (
        matched.groupBy("name", "shares")
        .agg(F.min("payload").alias("payload"))
        .select(
            "name",
            F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
            "payload",
        )
    )
    salted = skew.skew_join(keyed, salt_counts, ["name"]).withColumn(
        "share", F.pmod(F.xxhash64("revisit"), "shares")
    )
    # Repartition explicitly, or Spark would size the tasks by the narrow revisit rows rather than the joined payloads.
    repartitioned = salted.repartition(
        get_shuffle_partitions(records.sparkSession), "name", "share"
    )
    resolved = repartitioned.join(
        replicated.hint("merge"), ["name", "share"], "left"
    ).select("revisit.*", "payload")
    null_key_revisits = revisits.filter(F.col("name").isNull()).select("revisit.*")
    return responses.unionByName(resolved).unionByName(
        null_key_revisits, allowMissingColumns=True
    )


def build_inventory(records: DataFrame) -> DataFrame:
    """Build an inventory with one row per response or revisit.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. Size and
    SHA-256 are computed from the stored payload. A revisit inherits them from its response, whose page ID is in
    ``refers_to``. All three are null if that response is not in ``records``.
    """
    is_revisit = F.col("record_type") == "revisit"
    metrics = F.length("payload").cast("long").alias("payload_bytes"), F.sha2(
        "payload", 256
    ).alias("payload_digest")
    stats = records.filter(F.col("record_type").isin("response", "revisit")).select(
        "record_type",
        F.when(is_revisit, F.col("original_id"))
        .otherwise(F.col("record_id"))
        .alias("stored_as"),
        F.struct("page_id", *metrics).alias("page"),
    )
    stats = checkpoint(stats)
    responses = stats.filter(~is_revisit).withColumn("stored", F.col("page"))
    originals = responses.groupBy("stored_as").agg(F.min("stored").alias("stored"))
    return responses.unionByName(
        skew.skew_join(stats.filter(is_revisit), originals, ["stored_as"], "left")
    ).select(
        "page.page_id",
        "stored.payload_bytes",
        "stored.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("stored.page_id")).alias("refers_to"),
    )
