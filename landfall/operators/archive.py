"""Input archiving: derive archive names and move loaded files there, safely.

The archive name of a file replaces the first ``input_data`` of its
bucket-relative name with ``archive``.  A name without ``input_data`` is
refused, since its target would be the file itself.

Moves run on executors, one task per slice of the manifest, through pyarrow's
filesystem layer (local, HDFS, GCS or S3 as installed).  Each move is
idempotent: a rename within one filesystem, else a copy to a temporary name
beside the target, renamed into place before the source is removed.  An existing target of the same size counts as an
earlier copy (only the source is deleted); one of a different size is a
conflict and nothing changes.  A missing source with an existing target counts
as already moved, so a rerun after a partial failure finishes the job and
overwrites nothing.
"""

from __future__ import annotations

import posixpath
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import glob_regex
from landfall.sources.files import open_fs

MOVED, CONFLICT, REFUSED, MISSING = "moved", "conflict", "refused", "missing"
ARCHIVE_RESULT_SCHEMA = "source_uri string, target_uri string, status string"


def plan_columns(path: Column, root: str) -> dict[str, Column]:
    """``source``, ``target``, ``target_uri`` and ``refused`` for a path under ``root``."""
    source = F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)
    at = F.instr(source, "input_data")
    target = F.when(at > 0, F.overlay(source, F.lit("archive"), at, F.lit(len("input_data"))))
    return {
        "source": source,
        "target": target,
        "target_uri": F.when(target.isNotNull(), F.concat(F.lit(root), target)),
        "refused": at == 0,
    }


def archive_plan(files: DataFrame, root: str, path: str = "path") -> DataFrame:
    """Add each file's archive ``source, target, target_uri, refused``."""
    cols = plan_columns(F.col(path), root)
    return files.select("*", *[c.alias(n) for n, c in cols.items()])


def matches_glob(path: Column, root: str, glob: str) -> Column:
    """Whether a full path under ``root`` matches a bucket-relative glob."""
    rel = F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30))
    return F.coalesce(rel.rlike(glob_regex(glob)), F.lit(False))


def _move_one(src: str, tgt: str | None) -> str:
    if tgt is None:
        return REFUSED
    from pyarrow import fs as pafs

    sfs, spath = open_fs(src)
    tfs, tpath = open_fs(tgt)
    s_info = sfs.get_file_info(spath)
    t_info = tfs.get_file_info(tpath)
    s_there = s_info.type == pafs.FileType.File
    t_there = t_info.type == pafs.FileType.File
    if t_there:
        if not s_there:
            return MOVED
        if t_info.size != s_info.size:
            return CONFLICT
        # An earlier run copied the file but did not get to remove the source.
        sfs.delete_file(spath)
        return MOVED
    if not s_there:
        return MISSING
    tfs.create_dir(posixpath.dirname(tpath), recursive=True)
    if sfs.type_name == tfs.type_name:
        # One filesystem: a rename, so the file is always whole at one of the two names.
        sfs.move(spath, tpath)
        return MOVED
    tmp = f"{tpath}.copying-{uuid.uuid4().hex}"
    with sfs.open_input_stream(spath) as i, tfs.open_output_stream(tmp) as o:
        while True:
            chunk = i.read(8 << 20)
            if not chunk:
                break
            o.write(chunk)
    tfs.move(tmp, tpath)
    sfs.delete_file(spath)
    return MOVED


def _move_batches(batches):
    for pdf in batches:
        status = [_move_one(s, t if isinstance(t, str) else None)
                  for s, t in zip(pdf["source_uri"], pdf["target_uri"])]
        yield pd.DataFrame({"source_uri": pdf["source_uri"], "target_uri": pdf["target_uri"],
                            "status": status})


def archive_files(manifest: DataFrame, root: str, path: str = "path") -> DataFrame:
    """Move every manifest file to its archive name; one row ``source_uri, target_uri, status``.

    Statuses: 'moved', 'conflict' (a different object holds the target),
    'refused' (no archive name) and 'missing' (neither source nor target
    exists).  The moves happen when the result is computed; compute it once.
    """
    cols = plan_columns(F.col(path), root)
    todo = manifest.select(F.col(path).alias("source_uri"), cols["target_uri"].alias("target_uri"))
    return todo.mapInPandas(_move_batches, ARCHIVE_RESULT_SCHEMA)


def archive_conflicts(manifest: DataFrame, archived: DataFrame, root: str) -> DataFrame:
    """Manifest files whose archive target already exists, with both sizes.

    ``manifest`` holds ``path, length``; ``archived`` the archive area's
    ``path, size_bytes``.  Equal sizes suggest an earlier copy.
    """
    plan = archive_plan(manifest, root).where(F.col("target_uri").isNotNull())
    targets = archived.select(F.col("path").alias("target_uri"), F.col("size_bytes").alias("target_bytes"))
    return plan.join(targets, "target_uri").select(
        F.col("path").alias("source_uri"), "target_uri",
        F.col("length").cast("long").alias("source_bytes"), F.col("target_bytes").cast("long"),
        (F.col("length") == F.col("target_bytes")).alias("same_size"))


def archive_resume_plan(manifest: DataFrame, inventory: DataFrame, root: str) -> DataFrame:
    """What an archive run that was cut off still has to do for each file of its manifest.

    ``manifest`` holds ``path``; ``inventory`` lists the bucket afterwards, as
    ``path, generation, size_bytes, md5_hex``, where the highest generation of a
    path counts.  Adds ``source_uri, target_uri, action``: 'none' (already
    moved), 'move', 'delete_source' (size and checksum prove the copy),
    'conflict' (they don't) or 'missing'.
    """
    now = inventory.groupBy("path").agg(F.max_by(F.struct("size_bytes", "md5_hex"), "generation").alias("object"))
    source = now.select(F.col("path").alias("source_uri"), F.col("object").alias("__source"))
    target = now.select(F.col("path").alias("target_uri"), F.col("object").alias("__target"))
    files = manifest.select("*", F.col("path").alias("source_uri"), plan_columns(F.col("path"), root)["target_uri"].alias("target_uri"))
    there, copied = F.col("__source").isNotNull(), F.col("__target").isNotNull()
    action = (F.when(~there & ~copied, "missing").when(~there, "none").when(~copied, "move")
              .when(F.col("__source") == F.col("__target"), F.when(F.col("__source.md5_hex").isNotNull(), "delete_source")))
    return (files.join(source, "source_uri", "left").join(target, "target_uri", "left")
            .select(*manifest.columns, "source_uri", "target_uri", F.coalesce(action, F.lit("conflict")).alias("action")))


def archive_reconcile(landing: DataFrame, moves: DataFrame, root: str, glob: str) -> DataFrame:
    """Account for every landing object after a glob load.

    ``landing`` lists the objects (``file_id, path``), ``moves`` the archive
    outcome of the load (``source_uri, status``).  ``matched`` tells whether the
    glob selected the object, ``archived`` whether it was moved; ``reason`` is
    null for archived objects, else 'outside_glob' or 'target_conflict'.
    """
    moved = moves.where(F.col("status") == MOVED).select(F.col("source_uri").alias("path"),
                                                         F.lit(True).alias("__moved"))
    matched = matches_glob(F.col("path"), root, glob)
    out = landing.select("file_id", "path").join(moved, "path", "left")
    archived = F.coalesce(F.col("__moved"), F.lit(False))
    return out.select(
        "file_id", "path", matched.alias("matched"), archived.alias("archived"),
        F.when(archived, F.lit(None).cast("string"))
         .when(~matched, F.lit("outside_glob"))
         .otherwise(F.lit("target_conflict")).alias("reason"))
