"""Allow or block URLs using host and path-prefix rules indexed as sorted digest arrays.

Spark sorts the rules by their 64-bit xxhash and writes them as files that can be memory-mapped.
Each executor fetches the files once and its workers share them through the page cache, so many
millions of rules use no heap memory and the input pages are never shuffled. Each batch of URLs is
looked up by binary search, and hits are checked against the stored string to rule out collisions.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from airtally.functions.sql import aliased_columns
from airtally.llm.arrays import lengths_to_segment_ids, concat_ranges
from airtally.llm.steps import materialize_with_metrics
from airtally.sources.storage import (
    list_child_names,
    new_scratch_dir,
    temporary_scratch,
)

FILE_BYTES = 64 << 20

_ENTRY_OVERHEAD = 32
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_URL = "'://([^/?#]*)([^?#]*)'"


def _lower_ascii(text: str) -> str:
    return f"translate({text}, '{_LETTERS.upper()}', '{_LETTERS}')"


def _digests(names: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))


def _serialize_index(entries: pa.Table) -> pa.Table:
    """Sort the entries by digest and serialize them as a single-batch Arrow IPC stream."""
    keyed_entries = entries.drop_columns("file").append_column(
        "key", pa.array(_digests(entries["name"].to_pylist()))
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, keyed_entries.schema) as writer:
        writer.write_table(keyed_entries.sort_by("key").combine_chunks())
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def _lookup_values(
    index_batches: list[pa.RecordBatch], names: list[str], column: str
) -> dict:
    """Map each name found in the memory-mapped index to its value in ``column``."""
    digests = _digests(names)
    lookup_names = pa.array(names, pa.string())
    values_by_name = {}
    for batch in index_batches:
        keys = batch["key"].to_numpy()
        starts = np.searchsorted(keys, digests)
        hit_counts = np.searchsorted(keys, digests, "right") - starts
        candidates = batch.select(["name", column]).take(
            concat_ranges(starts, hit_counts)
        )
        matches = candidates.filter(
            pc.equal(
                candidates["name"],
                lookup_names.take(lengths_to_segment_ids(hit_counts)),
            )
        )
        values_by_name.update(
            zip(matches["name"].to_pylist(), matches[column].to_pylist())
        )
    return values_by_name


def _candidate_domains(host: str, longest: int) -> list[str]:
    """Return the host and its parent domains, skipping any longer than the longest rule host."""
    suffix = f".{host}"[-longest - 1 :]
    return [suffix[i + 1 :] for i, character in enumerate(suffix) if character == "."]


def _match_rules(
    index_batches: list[pa.RecordBatch],
    longest_host: int,
    hosts: list[str],
    paths: list[str],
) -> tuple[list, list]:
    """Return the longest matching rule and its verdict for each host and path, or None.

    A host's entry lists the lengths of its rules' paths, so only those prefixes are probed.
    """
    domains_by_host = {
        host: _candidate_domains(host, longest_host) for host in set(hosts)
    }
    path_lengths = _lookup_values(
        index_batches, list(set().union(*domains_by_host.values())), "path_lengths"
    )
    candidates = [
        [
            domain + path[:length]
            for domain in domains_by_host[host]
            for length in path_lengths.get(domain, ())
            if length <= len(path)
        ]
        for host, path in zip(hosts, paths)
    ]
    verdicts = _lookup_values(index_batches, list(set().union(*candidates)), "verdict")
    rules = [
        max(filter(verdicts.get, names), key=len, default=None) for names in candidates
    ]
    return rules, [verdicts.get(rule) for rule in rules]


def _probe(
    batches: Iterable[pa.RecordBatch],
    files: Sequence[str],
    longest_host: int,
    default: str,
) -> Iterator[pa.RecordBatch]:
    mapped_files = (pa.memory_map(SparkFiles.get(name)) for name in files)
    index_batches = [
        pa.ipc.open_stream(file).read_next_batch()
        for file in mapped_files
        if file.size()
    ]
    for batch in batches:
        hosts = batch["host"].to_pylist()
        paths = batch["path"].to_pylist()
        rules, verdicts = _match_rules(index_batches, longest_host, hosts, paths)
        batch_with_rules = batch.append_column("rule", pa.array(rules, pa.string()))
        yield batch_with_rules.append_column(
            "verdict", pa.array(verdicts, pa.string()).fill_null(default)
        )


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build entries keyed by ``name``: a ``verdict`` per rule and ``path_lengths`` per host."""
    normalized_rules = rules.select(
        "verdict",
        *aliased_columns(host=_lower_ascii("host"), path="coalesce(path, '')"),
    ).where("host != '' AND verdict IS NOT NULL")
    is_valid = "verdict IN ('allow', 'block') AND left(path, 1) IN ('', '/') AND instr(host, '/') = 0"
    stack_expr = "stack(2, host || path, verdict, NULL, host, NULL, length(path))"
    return (
        normalized_rules.selectExpr(
            f"{stack_expr} AS (name, verdict, path_length)", f"{is_valid} AS sound"
        )
        .groupBy("name")
        .agg(
            *aliased_columns(
                verdict="max(verdict)",
                path_lengths="collect_set(path_length)",
                sound="bool_and(sound)",
            )
        )
    )


@dataclass(frozen=True)
class UrlFilter:
    """An index of URL rules distributed to the executors; see :meth:`build`."""

    files: tuple[str, ...]
    longest_host: int

    @classmethod
    def build(cls, rules: DataFrame, *, max_bytes: int = 16 << 30) -> "UrlFilter":
        """Index rules with ``host``, ``path`` and ``verdict`` (``allow`` or ``block``) columns.

        A null or empty path matches every path. Rules without a host or verdict are ignored, and
        ``block`` takes precedence when rules differ only in verdict. Raises ``ValueError`` if a
        rule is malformed or the index would exceed ``max_bytes`` of disk per executor.
        """
        spark = rules.sparkSession
        index_dir = new_scratch_dir(spark, "url-index")
        with temporary_scratch(spark):
            entries, metrics = materialize_with_metrics(
                _build_index_entries(rules),
                "url-rules",
                bytes=f"coalesce(sum(octet_length(name) + {_ENTRY_OVERHEAD}), 1)",
                longest_host="coalesce(max(IF(size(path_lengths) > 0, length(name), 0)), 0)",
                malformed="min(IF(sound, NULL, name))",
            )
            if metrics["malformed"] is not None:
                raise ValueError(
                    f"a rule for {metrics['malformed']} has a bad host, path or verdict"
                )
            if metrics["bytes"] > max_bytes:
                raise ValueError(
                    f"the rules take {metrics['bytes']} bytes, more than max_bytes"
                )
            file_id = pmod(xxhash64("name"), lit(ceil(metrics["bytes"] / FILE_BYTES)))
            entries_by_file = (
                entries.drop("sound").withColumn("file", file_id).groupBy("file")
            )
            contents = entries_by_file.applyInArrow(_serialize_index, "content binary")
            # The text writer outputs the bytes unchanged, and Arrow ignores the trailing newline.
            contents.selectExpr("string(content)").write.option(
                "maxRecordsPerFile", 1
            ).text(index_dir, compression="none")
        files = tuple(
            name
            for name in list_child_names(spark, index_dir)
            if name.startswith("part-")
        )
        for name in files:
            spark.sparkContext.addFile(f"{index_dir}/{name}")
        return cls(files, metrics["longest_host"])

    def judge(self, pages: DataFrame, *, default: str = "allow") -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row's ``url``.

        The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and
        the path from there to ``?`` or ``#``. Both are empty for a null URL or one without
        ``://``. A rule matches its host and all subdomains if its path is a prefix of the URL's.
        The longest rule wins, with ties broken by the longer host. If no rule matches, ``rule``
        is null and the verdict is ``default``. Null ids and duplicate rows are passed through.
        """
        probe = partial(
            _probe, files=self.files, longest_host=self.longest_host, default=default
        )
        host, path = (
            f"regexp_extract(coalesce(url, ''), {_URL}, {group})" for group in (1, 2)
        )
        parsed_urls = pages.select(
            *aliased_columns(
                page_id="bigint(page_id)", host=_lower_ascii(host), path=path
            )
        )
        schema = "page_id long, host string, path string, rule string, verdict string"
        return parsed_urls.mapInArrow(probe, schema)
