"""Frozen image encoders applied with ``predict_batch_udf``.

An encoder is a ``make_predict_fn``: a function that loads the model once per
Python worker and returns ``predict(batch) -> features`` over a NumPy batch of
flattened tensors. Any frozen model fits this shape, for example an ONNX
network run with ``onnxruntime``. The default encoder needs no weights: it
averages the tensor over a grid of cells, channel by channel, which gives a
small colour-layout vector.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column
from pyspark.sql import types as T

BATCH = 64


def colour_layout_encoder(height: int = 112, width: int = 112, channels: int = 3, grid: int = 4) -> Callable:
    """A ``make_predict_fn`` giving ``grid * grid * channels`` cell means per image."""

    def make_predict_fn():
        def predict(batch: np.ndarray) -> np.ndarray:
            x = batch.reshape(len(batch), grid, height // grid, grid, width // grid, channels)
            return x.mean(axis=(2, 4)).reshape(len(batch), -1).astype(np.float32)

        return predict

    return make_predict_fn


def embed(data: Column, make_predict_fn: Callable, shape: list[int], batch_size: int = BATCH) -> Column:
    """Apply a frozen encoder to a column of flattened tensors of ``shape``."""
    encode = predict_batch_udf(
        make_predict_fn,
        return_type=T.ArrayType(T.FloatType()),
        batch_size=batch_size,
        input_tensor_shapes=[shape],
    )
    return encode(data)
