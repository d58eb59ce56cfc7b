"""Column expressions for JPEG decoding and encoding, using the JVM's built-in codec.

Spark's ``image`` data source uses the same codec, but is read-only and limited to standalone files. ``Jpeg.java``
exposes it for binary columns. It is compiled on first use by Spark's bundled Janino, so nothing needs to be installed.
"""

from __future__ import annotations

import tempfile
import zipfile
from functools import lru_cache
from importlib.resources import files
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    struct,
    substring,
    when,
)

from sporeprint.imaging.codec import MAX_PIXELS, PNG_START

QUALITY = 75

_JPEG_SIGNATURE = b"\xff\xd8\xff"
_UDF_RETURN_TYPES = {
    "Decode": "binary",
    "Header": "binary",
    "Pieces": "array<struct<piece: binary, is_last: boolean>>",
    "Encode": "binary",
}


def to_decodable(
    spark: SparkSession, content: str, *, size_only: bool = False
) -> Column:
    """Convert file content for ``codec``: PNGs pass through, complete and valid JPEGs become bitmaps, the rest null.

    With ``size_only``, a JPEG is still fully validated, but its pixels are discarded.
    """
    _register_udfs(spark)
    bitmap = call_function(
        f"sporeprint_jpeg_{'header' if size_only else 'decode'}",
        content,
        lit(MAX_PIXELS),
    )
    return when(_starts_with(content, PNG_START), col(content)).when(
        _starts_with(content, _JPEG_SIGNATURE), bitmap
    )


def to_decodable_chunks(spark: SparkSession, content: str) -> Column:
    """Like :func:`to_decodable`, but explode each file into one or more ordered ``piece`` and ``is_last`` rows.

    Spark copies a row several times when transferring it to Python, and a full photo bitmap would exhaust task memory.
    """
    _register_udfs(spark)
    chunks = call_function("sporeprint_jpeg_pieces", content, lit(MAX_PIXELS))
    single_chunk = struct(
        when(_starts_with(content, PNG_START), col(content)).alias("piece"),
        lit(True).alias("is_last"),
    )
    return inline(
        coalesce(
            when(_starts_with(content, _JPEG_SIGNATURE), chunks), array(single_chunk)
        )
    )


def encode_jpeg(spark: SparkSession, bitmap: str, quality: int = QUALITY) -> Column:
    """Deterministically encode ``codec.to_bitmap`` output as a baseline JPEG with 4:2:0 chroma subsampling."""
    _register_udfs(spark)
    return call_function("sporeprint_jpeg_encode", bitmap, lit(quality))


def _starts_with(content: str, prefix: bytes) -> Column:
    return substring(content, 1, len(prefix)) == prefix


@lru_cache(maxsize=16)
def _register_udfs(spark: SparkSession) -> None:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(files(__package__).joinpath("Jpeg.java").read_text())
    # Spark distributes the jar from the driver's local disk to the executors, so no shared storage is needed.
    jar_dir = Path(tempfile.mkdtemp(prefix="jpeg-", dir=SparkFiles.getRootDirectory()))
    jar_path = jar_dir / f"{jar_dir.name}.jar"
    with zipfile.ZipFile(jar_path, "w") as jar_file:
        for name, bytecode in compiler.getBytecodes().items():
            jar_file.writestr(f"{name.replace('.', '/')}.class", bytes(bytecode))
    spark.sparkContext._jsc.addJar(jar_path.as_uri())
    for name, return_ddl in _UDF_RETURN_TYPES.items():
        java_udf = (
            compiler.getClassLoader()
            .loadClass(f"{__package__}.Jpeg${name}")
            .newInstance()
        )
        return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(return_ddl)
        spark._jsparkSession.udf().register(
            f"sporeprint_jpeg_{name.lower()}", java_udf, return_type
        )
