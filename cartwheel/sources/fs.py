"""Small file-system operations through Hadoop's FileSystem API.

Used for the table store's manifests and for naming batch files, so the same
code works on local disk, HDFS and object stores.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopFS:
    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(p))]

    def list_files(self, p: str, filled: bool = False) -> list[str]:
        """The files in a folder; with ``filled`` only those that are not empty."""
        if not self.exists(p):
            return []
        return [s.getPath().toString() for s in self._fs.listStatus(self._path(p)) if s.isFile() and (s.getLen() or not filled)]

    def write_new(self, p: str, text: str) -> bool:
        """Create ``p`` with ``text`` unless it exists; False when another writer got there first."""
        tmp = f"{p}.{self._jvm.java.util.UUID.randomUUID().toString()}.tmp"
        out = self._fs.create(self._path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        try:
            self._move(tmp, p)
            return True
        except Py4JJavaError as error:
            self._fs.delete(self._path(tmp), False)
            if "FileAlreadyExists" in str(error.java_exception):
                return False
            raise

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._path(src), self._path(dst)))

    def replace_file(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst``, replacing a file already at ``dst`` in one rename."""
        self._move(src, dst, replace=True)

    def _move(self, src: str, dst: str, replace: bool = False) -> None:
        """Rename a file; fails if ``dst`` exists, unless it is to be replaced."""
        jvm = self._jvm
        dst_path = self._path(dst)
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), self._conf)
        option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self._gateway.new_array(option, 1)
        options[0] = option.OVERWRITE if replace else option.NONE
        context.rename(self._path(src), dst_path, options)

    def size(self, p: str) -> int:
        """Bytes of a file, or of all files below a folder."""
        return int(self._fs.getContentSummary(self._path(p)).getLength())

    def write_text(self, p: str, text: str) -> None:
        out = self._fs.create(self._path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def delete_own(self, p: str) -> None:
        """Remove a file or folder that the caller created in this run."""
        self._fs.delete(self._path(p), True)
