"""File sources: globs, frozen manifests, line scans and watched folders.

Paths are URIs (``gs://bucket/...``, ``hdfs://...``, ``file:/...``).  A manifest is
a DataFrame ``path string, length bigint`` of exactly the files a load works on;
it is taken once, at the start, so files that land later are neither read nor
archived by that run.

Spark's own file index hides names starting with ``_`` or ``.`` and a file stream
never delivers empty files, but landing drops hold both.  Files are therefore
listed here, and read on the executors in byte ranges that end at line breaks.
"""

from __future__ import annotations

import glob as globs
import json
import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

MANIFEST_SCHEMA = "path string, length bigint"
LINES_SCHEMA = "path string, position bigint, line string"

# Files a stream takes into one micro-batch at most, so a backlog is worked off
# in bounded batches instead of one batch the size of the backlog.
MAX_FILES_PER_TRIGGER = 1000
# Bytes of a file that one task reads at a time.
RANGE_BYTES = 32 << 20
# Compressed files are read whole.
COMPRESSED = r"\.(gz|bz2|zst|lz4)$"


def qualify(spark: SparkSession, uri: str) -> str:
    """Fully qualified form of a path (``/tmp/x`` becomes ``file:/tmp/x``)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def open_fs(uri: str) -> tuple[pafs.FileSystem, str]:
    """pyarrow filesystem and in-filesystem path for a Hadoop-style URI."""
    if "://" not in uri or uri.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub("^file:(//)?", "", uri) or "/"
    # Only the store goes through URI parsing, which would trip over or decode characters of file names.
    store, path = re.fullmatch("([^:]+://[^/]*)/?(.*)", uri, re.DOTALL).groups()
    fs, root = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", store) + "/")
    return fs, f"{root.rstrip('/')}/{path}"


def _alternatives(glob: str) -> Iterator[str]:
    """The globs that one with ``{a,b}`` stands for."""
    braces = re.search(r"\{([^{}]*)\}", glob)
    if not braces:
        yield glob
        return
    for part in braces[1].split(","):
        yield from _alternatives(glob[:braces.start()] + part + glob[braces.end():])


def _matching_files(glob: str) -> list[tuple[int, str, int]]:
    """``(modification time, path, length)`` of the files matching a qualified glob, oldest first."""
    fs, inner = open_fs(glob)
    store = glob[:-len(inner)] if glob.endswith(inner) else ""
    found = {}
    for pattern in _alternatives(inner):
        fixed = posixpath.dirname(re.split(r"[*?\[]", pattern)[0])
        folder = pafs.FileSelector(fixed, allow_not_found=True, recursive="/" in pattern[len(fixed) + 1:])
        is_match = re.compile(globs.translate(pattern, recursive=True, include_hidden=True)).match
        found |= {f.path: f for f in fs.get_file_info(folder) if f.type == pafs.FileType.File and is_match(f.path)}
    return sorted((f.mtime_ns or 0, store + f.path, f.size) for f in found.values())


def list_glob(spark: SparkSession, glob: str) -> list[tuple[str, int]]:
    """Files matching a glob, as ``(path, length)``.

    ``*`` and ``?`` do not cross ``/``, and ``**/`` stands for any folders or none;
    ``[ab]`` and ``{a,b}`` are alternatives.
    Hidden names and empty files are listed like any other.  Raises
    ``FileNotFoundError`` when nothing matches.
    """
    files = sorted((path, length) for _, path, length in _matching_files(qualify(spark, glob)))
    if not files:
        raise FileNotFoundError(f"no file matches {glob}")
    return files


def list_file(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """One named file as ``[(path, length)]``, its name taken literally (no glob)."""
    path = qualify(spark, path)
    fs, inner = open_fs(path)
    info = fs.get_file_info(inner)
    if info.type != pafs.FileType.File:
        raise FileNotFoundError(f"no file {path}")
    return [(path, info.size)]


def file_manifest(spark: SparkSession, glob: str, literal: bool = False) -> DataFrame:
    """Freeze the files matching ``glob`` (or the one file it names, with ``literal``)
    as a manifest ``path, length``."""
    files = list_file(spark, glob) if literal else list_glob(spark, glob)
    return spark.createDataFrame(pa.table({"path": [p for p, _ in files], "length": [n for _, n in files]}))


def _read_range(path: str, start: int, end: int) -> tuple[int, bytes]:
    """The lines that start in a byte range of a file, and where; the last one may reach beyond the range."""
    fs, inner = open_fs(path)
    if re.search(COMPRESSED, path):
        with fs.open_input_stream(inner) as stream:
            return 0, stream.read()
    with fs.open_input_file(inner) as file:
        # A line starts where the byte before is a line break.
        before = max(start - 1, 0)
        file.seek(before)
        data = file.read(end - before)
        skipped = data.find(b"\n") + 1 if start else 3 * data.startswith(b"\xef\xbb\xbf")
        if start and skipped in (0, len(data)):
            return start, b""
        parts = [data[skipped:]]
        while parts[-1] and not parts[-1].endswith(b"\n"):
            more = file.read(1 << 16)
            parts.append(more[:more.find(b"\n") + 1] or more)
        return before + skipped, b"".join(parts)


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start, end in zip(*(column.to_pylist() for column in batch.columns)):
            start, data = _read_range(path, start, end)
            if not data:
                continue
            lines = pc.split_pattern(pa.array([data.removesuffix(b"\n")], pa.binary()), b"\n").flatten()
            lengths = pc.add(pc.binary_length(lines).cast(pa.int64()), 1)
            positions = pc.subtract(pc.cumulative_sum(lengths, start=start), lengths)
            try:
                lines = lines.cast(pa.string())
            except pa.ArrowInvalid:  # not UTF-8 throughout
                lines = pa.array([line.decode("utf-8", "replace") for line in lines.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(path), len(lines)), positions, lines],
                                             ["path", "position", "line"])


def scan_lines(manifest: DataFrame) -> DataFrame:
    """Every line of the manifest's files, as ``path, position, line``.

    ``position`` is the byte at which a line starts in its file.  Lines end at ``\\n``; blank lines are kept and nothing is
    trimmed.  Empty files give no rows.
    """
    spark = manifest.sparkSession
    files = manifest.where("length > 0")
    count, total = files.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    step = F.when(F.col("path").rlike(COMPRESSED), F.col("length")).otherwise(F.lit(RANGE_BYTES))
    ranges = files.select("path", "length", step.alias("step")) \
        .select("path", "length", "step", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.col("step"))).alias("start")) \
        .select("path", "start", F.least(F.col("start") + F.col("step"), "length").alias("end"))
    tasks = max(total // RANGE_BYTES + 1, min(count, 2 * spark.sparkContext.defaultParallelism))
    return ranges.repartition(tasks).mapInArrow(_read_lines, LINES_SCHEMA)


def distinct_files(manifest: DataFrame) -> DataFrame:
    """The manifest without copies: of files with equal lines in equal order the first by path stays.

    Lines are hashed with their places and the hashes combined in any order, so
    no task needs a whole file.  Files without lines are left out.
    """
    place = F.struct("position", "line")
    lines = scan_lines(manifest).groupBy("path").agg(
        F.count("*").alias("lines"), F.bit_xor(F.xxhash64(place)).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), place)).alias("b"))
    return lines.groupBy("lines", "a", "b").agg(F.min("path").alias("path")).join(manifest, "path").select("path", "length")


def scan_manifest(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Every line of exactly the manifest's files, as ``path, line``; see :func:`scan_lines`."""
    return scan_lines(manifest).select("path", "line")


def scan_text(spark: SparkSession, glob: str) -> DataFrame:
    """Lines of the files matching ``glob`` as ``value``, hidden names included."""
    return scan_manifest(spark, file_manifest(spark, glob)).select(F.col("line").alias("value"))


class NewFiles(DataSource):
    """Streaming source of the files that appear under a glob, each delivered once as ``path, length``.

    Options: ``glob`` (qualified), ``log``, a folder for the source's own record,
    and ``maxFiles`` for each poll.  The record has one numbered entry for each
    poll that found new files, written before the stream hears of them, and
    offsets count its entries.  So a batch that is run again gets the same files,
    and what has been delivered does not depend on names, times or arrival order.
    """

    @classmethod
    def name(cls) -> str:
        return "new_files"

    def schema(self) -> str:
        return MANIFEST_SCHEMA

    def streamReader(self, schema) -> "NewFilesReader":
        return NewFilesReader(self.options["glob"], self.options["log"], int(self.options.get("maxFiles", 0)))


class NewFilesReader(DataSourceStreamReader):
    #: Every so many entries, one repeats all paths before it, so that a restart reads few of them.
    ENTRIES_TO_REPEAT = 100

    def __init__(self, glob: str, log: str, max_files: int):
        self.glob, self.log, self.max_files = glob, log, max_files
        self.seen: set[str] | None = None
        self.entries = 0

    def _entry(self, number: int) -> dict:
        fs, folder = open_fs(self.log)
        with fs.open_input_stream(f"{folder}/{number}.json") as stream:
            return json.loads(stream.read())

    def _recall(self) -> None:
        """Take up the record of earlier runs."""
        fs, folder = open_fs(self.log)
        fs.create_dir(folder, recursive=True)
        names = [f.base_name for f in fs.get_file_info(pafs.FileSelector(folder))]
        self.entries, self.seen = sum(bool(re.fullmatch(r"\d+\.json", name)) for name in names), set()
        for number in reversed(range(self.entries)):
            entry = self._entry(number)
            self.seen.update(path for path, _ in entry["files"])
            if "before" in entry:
                self.seen.update(entry["before"])
                break

    def _record(self, files: list[tuple[str, int]]) -> None:
        entry = {"files": files} | ({"before": sorted(self.seen)} if self.entries % self.ENTRIES_TO_REPEAT == 0 else {})
        fs, folder = open_fs(self.log)
        with fs.open_output_stream(f"{folder}/_next") as stream:
            stream.write(json.dumps(entry).encode())
        fs.move(f"{folder}/_next", f"{folder}/{self.entries}.json")
        self.seen.update(path for path, _ in files)
        self.entries += 1

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        if self.seen is None:
            self._recall()
        new = [(path, length) for _, path, length in _matching_files(self.glob) if path not in self.seen]
        if new:
            self._record(new[:self.max_files or None])
        return {"entries": self.entries}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._entry(number)["files"]) for number in range(start["entries"], end["entries"])]

    def read(self, partition: InputPartition) -> Iterator[tuple[str, int]]:
        return map(tuple, partition.value)


def stream_files(spark: SparkSession, glob: str, log: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files that appear under ``glob``, each once, as a manifest ``path, length``.

    ``log`` is a folder that belongs to this stream as its checkpoint does, and
    may lie in it.  Read the lines of a micro-batch with :func:`scan_lines`.
    """
    spark.dataSource.register(NewFiles)
    return spark.readStream.format("new_files").option("glob", qualify(spark, glob)).option("log", qualify(spark, log)) \
        .option("maxFiles", max_files_per_trigger or 0).load()
