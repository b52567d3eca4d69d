"""Small file-system helpers over Hadoop's FileSystem API; they work on any storage Spark is configured for."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import UnsupportedOperationException
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder this run created."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Paths of the entries directly inside ``path``."""
    fs, p = _fs_path(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file that fits into memory."""
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str, encoding: str = "UTF-8") -> str:
    """The first line of a text file; the rest is not read."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs_path(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), encoding))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create the small file ``path``; False if it exists. Of several jobs only one succeeds.

    The text is written under another name first, so a reader never sees half of
    it. HDFS refuses to rename onto a file in one step; the local file system
    would replace it, so there a hard link is made, which fails if the name is taken.
    """
    jvm = spark.sparkContext._jvm
    draft = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    fs, source = _fs_path(spark, draft)
    target = jvm.org.apache.hadoop.fs.Path(path)
    try:
        if fs.getUri().getScheme() == "file":
            local = lambda p: jvm.java.io.File(p.toUri().getPath()).toPath()
            jvm.java.nio.file.Files.createLink(local(target), local(source))
        else:
            _context(spark, source).rename(source, target, _rename_options(spark, "NONE"))
        return True
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    finally:
        remove_own(spark, draft)


def _context(spark: SparkSession, path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return spark.sparkContext._jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.getFileSystem(conf).getUri(), conf)


def _rename_options(spark: SparkSession, name: str):
    kind = spark.sparkContext._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = spark.sparkContext._jvm.java.lang.Enum.valueOf(kind, name)
    return options


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move the file ``src`` to ``dst``; an earlier file of that name is there until the new one is."""
    fs, source = _fs_path(spark, src)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(target.getParent())
    _context(spark, source).rename(source, target, _rename_options(spark, "OVERWRITE"))


def join_files(spark: SparkSession, parts: list[str], dst: str) -> None:
    """Join this run's files ``parts``, in their order, into ``dst``; the parts are gone afterwards.

    HDFS links their blocks together without copying. Other storage copies them
    through a small buffer.
    """
    fs, first = _fs_path(spark, parts[0])
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rest = gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
    for i, part in enumerate(parts[1:]):
        rest[i] = jvm.org.apache.hadoop.fs.Path(part)
    try:
        if len(parts) > 1:
            fs.concat(first, rest)
        replace_file(spark, parts[0], dst)
        return
    except UnsupportedOperationException:
        pass
    whole = f"{parts[0]}.{uuid.uuid4().hex}"
    out = fs.create(jvm.org.apache.hadoop.fs.Path(whole), False)
    try:
        for part in parts:
            stream = fs.open(jvm.org.apache.hadoop.fs.Path(part))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
            finally:
                stream.close()
    finally:
        out.close()
    replace_file(spark, whole, dst)
    for part in parts:
        remove_own(spark, part)
