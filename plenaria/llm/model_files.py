"""Persist trained models as Parquet so that new documents can be scored without retraining."""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from plenaria.llm.adam import Weights
from plenaria.llm.batches import to_binary_array, to_utf8_buffer
from plenaria.llm.gru import SymbolClasses
from plenaria.llm.language_model import LanguageModel, Lexicon


def save_weights(
    spark: SparkSession, weights: Mapping[str, np.ndarray], path: str
) -> None:
    """Write named arrays, such as quality classifier weights, to the new directory ``path``, one row per array."""

    def serialize(array: np.ndarray) -> bytes:
        np.save(buffer := io.BytesIO(), array, allow_pickle=False)
        return buffer.getvalue()

    table = pa.table(
        {
            "name": list(weights),
            "array": [serialize(array) for array in weights.values()],
        }
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> Weights:
    """Load the named arrays written by :func:`save_weights`."""
    return {
        name: np.load(io.BytesIO(data))
        for name, data in spark.read.parquet(path).collect()
    }


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save a model to the new directory ``path``. Weights are written last, so a partial save cannot be loaded."""
    spark = model.counts.sparkSession
    lexicon = model.lexicon
    word_bytes, word_offsets = to_utf8_buffer(lexicon.words)
    arrays = {
        "sizes": np.array([model.buckets, model.total, model.distinct]),
        "spelling": word_bytes,
        "word_bounds": word_offsets,
        "counts": lexicon.counts,
        "frequencies": lexicon.frequencies,
        **lexicon.classes._asdict(),
    }
    model.counts.write.parquet(f"{path}/counts")
    save_weights(spark, arrays, f"{path}/lexicon")
    save_weights(spark, model.weights, f"{path}/weights")


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by :func:`save_language_model`."""
    weights = load_weights(spark, f"{path}/weights")
    arrays = load_weights(spark, f"{path}/lexicon")
    words = to_binary_array(arrays["spelling"], arrays["word_bounds"]).view(pa.string())
    lexicon = Lexicon(
        words,
        arrays["counts"],
        SymbolClasses(arrays["of_symbol"], arrays["bounds"]),
        arrays["frequencies"],
    )
    return LanguageModel(
        spark.read.parquet(f"{path}/counts"),
        *arrays["sizes"].tolist(),
        lexicon,
        weights,
    )
