"""URL allowlists and blocklists, stored as a memory-mapped array of sorted 64-bit digests.

Spark sorts the rules by XXH64 digest and writes the array in shards. Each executor fetches the shards once, and its
workers memory-map them, sharing one copy that the operating system pages in on demand. The pages DataFrame is never
shuffled: each batch of URLs is looked up by binary search, and digest matches are verified against the stored key.
"""

from __future__ import annotations

import posixpath
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    octet_length,
    regexp_extract,
    shiftright,
    substring_index,
    translate,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ratehouse.llm.arrays import concat_ranges
from ratehouse.llm.corpus import sanitize_text
from ratehouse.sources.scratch import materialize, create_scratch_folder

ALLOW, BLOCK = "allow", "block"
SHARD_BYTES = 32 << 20
# Maximum index size on each executor's disk, enough for about 50 million rules.
MAX_INDEX_BYTES = 4 << 30

_SPARK_SEED = 42
_ENTRY_BYTES = 32
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCH_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


@dataclass(frozen=True)
class RuleIndex:
    """The shard files of a digest array and the metadata needed for lookups."""

    files: tuple[str, ...]
    longest_host: int
    digest_bits: int


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if null or without `://`."""
    host = regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path as is, from the end of the host up to `?` or `#`. Empty if null or without `://`."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)


def build_rule_index(
    rules: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    max_bytes: int = MAX_INDEX_BYTES,
    digest_bits: int = 64,
) -> RuleIndex:
    """Write the digest array for `rules` (host, path, verdict) to shared storage and distribute it to the executors.

    A null path is treated as empty and matches the whole host. If a rule has both verdicts, block takes precedence.
    Rules that lack a host or verdict, or that can never match, are ignored. Raises ValueError if the index exceeds
    `max_bytes`. Reducing `digest_bits` causes more hash collisions but does not change the results.
    """
    entries = materialize(_build_index_entries(rules))
    size = (
        octet_length("key")
        + 4 * coalesce(array_size("path_lengths"), lit(0))
        + _ENTRY_BYTES
    )
    total_bytes, max_host_length = entries.agg(
        F.sum(size), F.max(F.length(substring_index("key", "/", 1)))
    ).first()
    if not total_bytes:
        return RuleIndex((), 0, digest_bits)
    if total_bytes > max_bytes:
        raise ValueError(
            f"the rules take {total_bytes} bytes on every executor, more than the {max_bytes} allowed"
        )
    hashed = entries.withColumn("digest", shiftright(xxhash64("key"), 64 - digest_bits))
    ordered = hashed.repartitionByRange(
        -(-total_bytes // shard_bytes), "digest"
    ).sortWithinPartitions("digest")
    spark = rules.sparkSession
    folder = f"{create_scratch_folder(spark)}/url-rules"
    # The text writer writes bytes verbatim, so each file is one Arrow stream plus a trailing newline.
    ordered.mapInArrow(_serialize_shard, "shard binary").select(
        col("shard").cast("string")
    ).write.text(folder, "none")
    files = (
        spark.read.format("binaryFile")
        .load(folder)
        .filter("length > 0")
        .select("path")
        .collect()
    )
    for file in files:
        spark.sparkContext.addFile(file.path)
    return RuleIndex(
        tuple(posixpath.basename(file.path) for file in files),
        max_host_length,
        digest_bits,
    )


def with_url_verdicts(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` for each row's `url`.

    A rule matches its host and all subdomains if the URL path starts with the rule's path. The longest rule takes
    precedence, and ties go to the longer host. If no rule matches, as for null, empty and schemeless URLs, `rule` is
    null and the verdict is `default`. Rows are processed independently, so duplicates are preserved.
    """

    @arrow_udf("rule string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        digest_array = _DigestArray(index)
        for hosts, paths in batches:
            yield _find_best_rules(
                digest_array, hosts.to_pylist(), paths.to_pylist(), index.longest_host
            )

    host, path = url_host("url"), url_path("url")
    match = match_rules(host, path)
    verdict = coalesce(match["verdict"], lit(default))
    return pages.withColumns(
        {"host": host, "path": path, "rule": match["rule"], "verdict": verdict}
    )


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build (key, verdict, path_lengths) entries: one per rule, and one per host with the prefix lengths to look up."""
    host = translate("host", string.ascii_uppercase, string.ascii_lowercase)
    rules = rules.select(
        host.alias("host"), coalesce("path", lit("")).alias("path"), "verdict"
    )
    rules = rules.filter(
        col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)")
    )
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK))
    verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    verdicts = rules.groupBy(concat("host", "path").alias("key")).agg(
        verdict.alias("verdict")
    )
    hosts = rules.groupBy(col("host").alias("key")).agg(
        collect_set(F.length("path")).alias("path_lengths")
    )
    return verdicts.join(hosts, "key", "full")


def _serialize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        shard = pa.concat_batches(partition_batches)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, shard.schema) as writer:
            writer.write_batch(shard)
        yield pa.RecordBatch.from_pydict({"shard": [sink.getvalue().to_pybytes()]})


class _DigestArray:
    """Zero-copy reader for the memory-mapped shards of an index."""

    def __init__(self, index: RuleIndex):
        shards = [
            pa.ipc.open_stream(pa.memory_map(SparkFiles.get(name))).read_next_batch()
            for name in index.files
        ]
        self.shards = [(shard["digest"].to_numpy(), shard) for shard in shards]
        self.dropped_bits = 64 - index.digest_bits

    def find(self, keys: Sequence[str], column: str) -> Iterator[tuple[int, object]]:
        """Yield (position in `keys`, value of `column`) for each key found in the index."""
        hashes = map(xxh64_intdigest, map(str.encode, keys), repeat(_SPARK_SEED))
        query_digests = (
            np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
            >> self.dropped_bits
        )
        query_keys = pa.array(keys, pa.string())
        for digests, shard in self.shards:
            query_ids = np.flatnonzero(
                (query_digests >= digests[0]) & (query_digests <= digests[-1])
            )
            starts = np.searchsorted(digests, query_digests[query_ids], "left")
            hit_counts = (
                np.searchsorted(digests, query_digests[query_ids], "right") - starts
            )
            query_ids = np.repeat(query_ids, hit_counts)
            entry_ids = concat_ranges(starts, hit_counts)
            is_match = pc.equal(
                shard["key"].take(entry_ids), query_keys.take(query_ids)
            ).to_numpy(zero_copy_only=False)
            yield from zip(
                query_ids[is_match].tolist(),
                shard[column].take(entry_ids[is_match]).to_pylist(),
            )


def _find_best_rules(
    digest_array: _DigestArray, hosts: list[str], paths: list[str], max_host_length: int
) -> pa.Array:
    domains = [
        (row, domain)
        for row, host in enumerate(hosts)
        for domain in _iter_domain_suffixes(host, max_host_length)
    ]
    candidates = []
    for position, lengths in digest_array.find(
        [domain for _, domain in domains], "path_lengths"
    ):
        row, domain = domains[position]
        path = paths[row]
        candidates += [
            (row, domain, domain + path[:length])
            for length in lengths
            if length <= len(path)
        ]
    verdicts = digest_array.find([rule for _, _, rule in candidates], "verdict")
    matches = [
        (*candidates[position], verdict) for position, verdict in verdicts if verdict
    ]
    best_matches = [None] * len(hosts)
    for row, _, rule, verdict in sorted(
        matches, key=lambda match: (len(match[2]), len(match[1]))
    ):
        best_matches[row] = (rule, verdict)
    return pa.array(best_matches, _MATCH_TYPE)


def _iter_domain_suffixes(host: str, max_length: int) -> Iterator[str]:
    """Yield the host, then each of its parent domains that is at most `max_length` characters long."""
    yield host
    dot = host.find(".", max(0, len(host) - max_length - 1))
    while dot >= 0:
        yield host[dot + 1 :]
        dot = host.find(".", dot + 1)
