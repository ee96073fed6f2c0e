"""Image tensors: decode stored images, convert to RGB, resize, crop and normalise.

Decoding runs in the JVM: the current readable files are written out under
their store paths (each task writes its own rows), and Spark's ``image`` source
decodes them with Java ImageIO, PNG and JPEG alike, whatever the file name says.
Only resizing needs NumPy; it runs in Arrow batches whose size in bytes is
capped, since one decoded photo can take tens of megabytes. Cropping and
channel normalisation are array expressions that stay in the JVM.

A tensor is ``struct<height int, width int, channels int, data array<float>>``,
row-major with interleaved RGB, as the encoders expect.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.image_bytes import resize_bicubic

TENSOR = T.StructType(
    [
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("data", T.ArrayType(T.FloatType())),
    ]
)
SIZE = (112, 112)
# Per-channel mean and standard deviation of ImageNet pixels scaled to [0, 1],
# in RGB order: the usual constants for encoders pretrained on ImageNet.
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)
# Upper bound on the bytes of one Arrow batch of decoded images sent to Python.
BATCH_BYTES = 32 * 1024 * 1024
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_store_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to ``<folder>/<path>``; returns ``path, bytes``.

    Lazy: the files appear when the result is computed. Each task writes its own
    rows through Arrow's file systems (local, HDFS or object stores), and a
    retried task rewrites the same names, so the write is idempotent.
    """
    root = folder.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        made: set[str] = set()
        for pdf in batches:
            sizes = []
            for path, content in zip(pdf["path"], pdf["content"]):
                target = f"{base}/{path}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    filesystem.create_dir(parent, recursive=True)
                    made.add(parent)
                with filesystem.open_output_stream(target) as out:
                    out.write(bytes(content))
                sizes.append(len(content))
            yield pd.DataFrame({"path": pdf["path"], "bytes": pd.Series(sizes, dtype="int64")})

    return files.select("path", "content").mapInPandas(write, "path string, bytes bigint")


def read_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every image file under ``folder``: ``path`` (relative) and the ``image`` struct.

    Files ImageIO cannot decode are dropped. The ``image`` struct holds BGR(A)
    or grey bytes, row-major, as the image source returns them.
    """
    if not spark.conf.get(ARROW_BATCH_BYTES, None) or int(spark.conf.get(ARROW_BATCH_BYTES)) > BATCH_BYTES:
        spark.conf.set(ARROW_BATCH_BYTES, str(BATCH_BYTES))
    decoded = (
        spark.read.format("image")
        .option("dropInvalid", True)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    relative = F.regexp_extract(F.col("image.origin"), r"([^/]+/[^/]+)$", 1)
    return decoded.select(relative.alias("path"), "image")


def _to_rgb(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
    """An (h, w, 3) RGB array from the image source's grey, BGR or BGRA bytes."""
    px = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels == 1:
        return np.repeat(px, 3, axis=2)
    return px[:, :, 2::-1]


def tensor_of(image: pd.DataFrame, size: tuple[int, int]) -> pd.DataFrame:
    """Resize decoded images bicubically to ``size`` (aspect ratio ignored), scaled to [0, 1]."""
    h, w = size
    data = []
    for height, width, channels, raw in zip(image["height"], image["width"], image["nChannels"], image["data"]):
        rgb = _to_rgb(int(height), int(width), int(channels), raw)
        data.append((resize_bicubic(rgb, h, w) / 255.0).astype(np.float32).ravel())
    n = len(data)
    return pd.DataFrame(
        {
            "height": np.full(n, h, dtype=np.int32),
            "width": np.full(n, w, dtype=np.int32),
            "channels": np.full(n, 3, dtype=np.int32),
            "data": data,
        }
    )


def prepare_tensors(decoded: DataFrame, size: tuple[int, int] = SIZE) -> DataFrame:
    """``path`` and the RGB ``tensor`` of every decoded image."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(TENSOR)
    def to_tensor(image: pd.DataFrame) -> pd.DataFrame:
        return tensor_of(image, size)

    return decoded.select("path", to_tensor("image").alias("tensor"))


def crop_offsets(key: Column, seed: int, span_h: Column, span_w: Column) -> tuple[Column, Column]:
    """Offsets uniform in ``[0, span]``, drawn from a hash of ``(seed, key)``."""
    y = F.pmod(F.xxhash64(F.lit(seed), F.lit("y"), key), span_h + 1)
    x = F.pmod(F.xxhash64(F.lit(seed), F.lit("x"), key), span_w + 1)
    return y.cast("int"), x.cast("int")


def random_crop(tensors: DataFrame, size: tuple[int, int], seed: int = 42, key: str = "path", col: str = "tensor") -> DataFrame:
    """Cut a ``size`` window from each tensor at a reproducible per-row random offset.

    The offset is uniform over every position where the window fits; a tensor
    smaller than the window gives null. Each window row is one contiguous slice
    of the row-major data, so the cut is ``height`` slices inside the JVM.
    """
    ch, cw = size
    t = F.col(col)
    oy, ox = crop_offsets(F.col(key), seed, t["height"] - ch, t["width"] - cw)
    staged = tensors.withColumns({"__oy": oy, "__ox": ox})
    c = t["channels"]

    def window_row(i: Column) -> Column:
        start = ((F.col("__oy") + i) * t["width"] + F.col("__ox")) * c + 1
        return F.slice(t["data"], start.cast("int"), (c * cw).cast("int"))

    fits = (t["height"] >= ch) & (t["width"] >= cw)
    cropped = F.struct(
        F.lit(ch).alias("height"),
        F.lit(cw).alias("width"),
        c.alias("channels"),
        F.flatten(F.transform(F.sequence(F.lit(0), F.lit(ch - 1)), window_row)).alias("data"),
    )
    return staged.withColumn(col, F.when(fits, cropped)).drop("__oy", "__ox")


def normalize_channels(
    tensors: DataFrame,
    mean: Sequence[float] = IMAGENET_MEAN,
    std: Sequence[float] = IMAGENET_STD,
    col: str = "tensor",
) -> DataFrame:
    """``(x - mean[c]) / std[c]`` for every value of channel ``c`` of each tensor."""
    t = F.col(col)
    means = F.array(*[F.lit(float(m)) for m in mean])
    stds = F.array(*[F.lit(float(s)) for s in std])
    n = len(mean)

    def scale(x: Column, i: Column) -> Column:
        ch = i % n + 1
        return ((x - F.element_at(means, ch)) / F.element_at(stds, ch)).cast("float")

    return tensors.withColumn(col, t.withField("data", F.transform(t["data"], scale)))
