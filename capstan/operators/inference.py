"""Model jobs: the caller supplies the model, Spark supplies batching and scale.

A model is given as a picklable factory (a zero-argument callable). Each task calls
the factory once and reuses the model for every Arrow batch it processes, cutting
batches to the model's batch size. Only the needed columns enter Python.

Model interfaces:

- sentence encoder: ``encode(list[str]) -> np.ndarray`` of shape (n, d)
- tokenizer:        ``encode(list[str]) -> list[list[int]]`` content ids, no markers
- image generator:  ``load(checkpoint)`` then ``generate(prompt, steps, guidance) -> bytes``
- feature encoders: ``encode_images(array) -> (mean, std)``, ``encode_text(ids, mask)``

The ``Hashing*`` and ``Sketch*`` classes are small deterministic models that need no
weights: useful as baselines and for checking the jobs, not as substitutes for
trained networks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from capstan.functions import png
from capstan.functions.tokens import attention_mask, padded_ids
from capstan.operators._util import parallelism, spread
from capstan.operators.images import crop_tensor

# Captions per sentence-encoder call.
EMBED_BATCH = 128
WORD = re.compile(r"\w+", re.UNICODE)


def _stable_hash(text: str) -> int:
    return zlib.crc32(text.encode("utf-8"))


class HashingSentenceEncoder:
    """Bag of lower-case words hashed into ``dim`` signed buckets, L2-normalised."""

    def __init__(self, dim: int = 32):
        self.dim = dim

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for row, text in enumerate(texts):
            for word in WORD.findall(text.lower()):
                h = _stable_hash(word)
                out[row, h % self.dim] += 1.0 if (h >> 16) & 1 else -1.0
            norm = np.linalg.norm(out[row])
            if norm > 0:
                out[row] /= norm
        return out


class LetterShareEncoder:
    """The shares of the letters a to z among a text's ASCII letters, case ignored."""

    def encode(self, texts: list[str]) -> np.ndarray:
        counts = np.array([[text.count(chr(c)) + text.count(chr(c - 32))
                            for c in range(ord("a"), ord("z") + 1)] for text in texts],
                          dtype=np.float64).reshape(-1, 26)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


class HashingWordTokenizer:
    """Lower-case words mapped to ids in [1, vocab_size) by a stable hash."""

    def __init__(self, vocab_size: int = 49406):
        self.vocab_size = vocab_size

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [[1 + _stable_hash(w) % (self.vocab_size - 1)
                 for w in WORD.findall(t.lower())] for t in texts]


class ByteTokenizer:
    """The UTF-8 bytes of a text as its ids."""

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [list(text.encode("utf-8")) for text in texts]


class SketchImageGenerator:
    """Draws a small flat-colour PNG per request from a hash of its settings."""

    def __init__(self, size: int = 8):
        self.size = size
        self.checkpoint = None
        self.loads = 0

    def load(self, checkpoint) -> None:
        self.checkpoint = checkpoint
        self.loads += 1

    def generate(self, prompt: str, steps: int, guidance: float) -> bytes:
        key = f"{self.checkpoint}|{prompt}|{steps}|{guidance}"
        h = _stable_hash(key)
        colour = np.array([h & 255, (h >> 8) & 255, (h >> 16) & 255], dtype=np.uint8)
        return png.encode_rgb(np.broadcast_to(colour, (self.size, self.size, 3)))


class SketchFeatureEncoders:
    """Frozen-encoder baseline: pooled image latents and hashed token states."""

    def __init__(self, latent_channels: int = 4, latent_size: int = 32, text_width: int = 32):
        self.latent_channels = latent_channels
        self.latent_size = latent_size
        self.text_width = text_width
        rng = np.random.default_rng(0)
        self.mix = rng.standard_normal((latent_channels, 3)).astype(np.float32)
        self.table = rng.standard_normal((4096, text_width)).astype(np.float32)

    def encode_images(self, pixels: np.ndarray):
        c, h, w = pixels.shape
        f = h // self.latent_size
        pooled = pixels.reshape(c, self.latent_size, f, self.latent_size, f)
        mean = np.einsum("lc,chw->lhw", self.mix, pooled.mean(axis=(2, 4)))
        std = np.einsum("lc,chw->lhw", np.abs(self.mix), pooled.std(axis=(2, 4))) + 1e-3
        return mean.astype(np.float32), std.astype(np.float32)

    def encode_text(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = self.table[ids % len(self.table)]
        return (states * mask[:, None]).astype(np.float32)


def _chunks(values: list, size: int):
    for start in range(0, len(values), size):
        yield values[start:start + size]


def embedding_udf(model_factory: Callable = HashingSentenceEncoder,
                  batch_size: int = EMBED_BATCH, double: bool = False):
    """An Arrow-batched UDF: text -> vector from the supplied model, as array<float> or
    array<double>.

    The model is created once per task and fed ``batch_size`` texts at a time; the
    last, partial batch is encoded too.
    """

    dtype = np.float64 if double else np.float32

    @pandas_udf(T.ArrayType(T.DoubleType() if double else T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for texts in batches:
            values = texts.tolist()
            vectors = [v for chunk in _chunks(values, batch_size)
                       for v in np.asarray(model.encode(chunk), dtype=dtype)]
            yield pd.Series([v.tolist() for v in vectors], dtype="object")

    return encode


def embed_captions(captions: DataFrame, model_factory: Callable = HashingSentenceEncoder,
                   batch_size: int = EMBED_BATCH, text_col: str = "caption",
                   key_col: str = "caption_id") -> DataFrame:
    """One vector per row with a non-null text: key, embedding array<float>."""
    encode = embedding_udf(model_factory, batch_size)
    rows = spread(captions.filter(F.col(text_col).isNotNull()))
    return rows.select(key_col, encode(F.col(text_col)).alias("embedding"))


def content_ids(captions: DataFrame, tokenizer_factory: Callable = HashingWordTokenizer,
                text_col: str = "caption") -> DataFrame:
    """Adds ``content_ids``: the tokenizer's ids for each non-null text, no markers."""

    @pandas_udf(T.ArrayType(T.LongType()))
    def tokenize(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = tokenizer_factory()
        for texts in batches:
            ids = tokenizer.encode(texts.tolist())
            yield pd.Series([list(map(int, x)) for x in ids], dtype="object")

    return captions.filter(F.col(text_col).isNotNull()).withColumn(
        "content_ids", tokenize(F.col(text_col)))


def token_pad(rows: DataFrame, ids_col: str = "content_ids") -> DataFrame:
    """content_tokens, the 77 padded input_ids and the attention_mask."""
    ids = F.col(ids_col)
    return rows.withColumn("content_tokens", F.size(ids).cast("int")) \
        .withColumn("input_ids", padded_ids(ids)) \
        .withColumn("attention_mask", attention_mask(ids))


def tokenize_captions(captions: DataFrame,
                      tokenizer_factory: Callable = HashingWordTokenizer) -> DataFrame:
    """caption_id, content_tokens, input_ids and attention_mask per non-null caption."""
    padded = token_pad(content_ids(captions, tokenizer_factory))
    return padded.select("caption_id", "content_tokens", "input_ids", "attention_mask")


# Rows per batch written back by jobs whose rows hold images or large tensors.
OUTPUT_ROWS = 32

GENERATED_TYPE = "request_id bigint, file_name string, checkpoint bigint, image binary"


def generate_batch(requests: DataFrame, generator_factory: Callable = SketchImageGenerator,
                   tasks_per_checkpoint: int = 1) -> DataFrame:
    """One generated image per request (request_id, file_name, checkpoint, image).

    All requests of a checkpoint go to one task, which loads it once; a larger
    ``tasks_per_checkpoint`` trades more loads for more tasks. Requests without a
    checkpoint are spread over all tasks.
    """
    if "checkpoint" not in requests.columns:
        requests = requests.withColumn("checkpoint", F.lit(None).cast("bigint"))
    share = F.when(F.col("checkpoint").isNull(), F.col("request_id")).otherwise(
        F.pmod("request_id", F.lit(tasks_per_checkpoint)))
    ordered = (requests.select("request_id", "file_name", "prompt", "steps", "guidance",
                               F.col("checkpoint").cast("bigint").alias("checkpoint"))
               .repartition(parallelism(requests.sparkSession), "checkpoint", share)
               .sortWithinPartitions("checkpoint", "request_id"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generator = generator_factory()
        loaded = object()
        for frame in frames:
            for lo in range(0, len(frame), OUTPUT_ROWS):
                part = frame.iloc[lo:lo + OUTPUT_ROWS]
                images = []
                for row in part.itertuples(index=False):
                    checkpoint = None if pd.isna(row.checkpoint) else int(row.checkpoint)
                    if checkpoint != loaded:
                        generator.load(checkpoint)
                        loaded = checkpoint
                    images.append(generator.generate(row.prompt, int(row.steps),
                                                     float(row.guidance)))
                yield pd.DataFrame({"request_id": part["request_id"].to_numpy(),
                                    "file_name": part["file_name"].to_numpy(),
                                    "checkpoint": part["checkpoint"].to_numpy(),
                                    "image": images})

    return ordered.mapInPandas(run, GENERATED_TYPE)


LATENT_TYPE = ("image_id bigint, latent_mean binary, latent_std binary, "
               "flipped_mean binary, flipped_std binary, latent_shape array<int>")
TEXT_STATE_TYPE = "caption_id bigint, text_states binary, text_shape array<int>"


def _float_bytes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, dtype="<f4").tobytes()


def encode_images(images: DataFrame, encoders_factory: Callable = SketchFeatureEncoders
                  ) -> DataFrame:
    """Frozen-encoder latents of each training crop (image_id, pixels), plain and flipped.

    Mean and standard deviation are kept, so a trainer can draw a fresh sample each step.
    Arrays are little-endian float32 bytes plus a shape.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoders = encoders_factory()
        for frame in frames:
            for low in range(0, len(frame), OUTPUT_ROWS):
                rows = []
                for row in frame.iloc[low:low + OUTPUT_ROWS].itertuples(index=False):
                    pixels = crop_tensor(row.pixels)
                    mean, std = encoders.encode_images(pixels)
                    mirrored = encoders.encode_images(pixels[:, :, ::-1])
                    rows.append((row.image_id, *map(_float_bytes, (mean, std, *mirrored)),
                                 list(mean.shape)))
                yield pd.DataFrame(rows, columns=["image_id", "latent_mean", "latent_std",
                                                  "flipped_mean", "flipped_std",
                                                  "latent_shape"])

    return images.select("image_id", "pixels").mapInPandas(run, LATENT_TYPE)


def encode_texts(examples: DataFrame, encoders_factory: Callable = SketchFeatureEncoders
                 ) -> DataFrame:
    """Frozen-encoder text states of each tokenised example, as float32 bytes plus a shape."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoders = encoders_factory()
        for frame in frames:
            for low in range(0, len(frame), OUTPUT_ROWS):
                rows = []
                for row in frame.iloc[low:low + OUTPUT_ROWS].itertuples(index=False):
                    states = encoders.encode_text(np.asarray(row.input_ids, np.int64),
                                                  np.asarray(row.attention_mask, np.float32))
                    rows.append((row.caption_id, _float_bytes(states), list(states.shape)))
                yield pd.DataFrame(rows, columns=["caption_id", "text_states", "text_shape"])

    rows = spread(examples.select("caption_id", "input_ids", "attention_mask"))
    return rows.mapInPandas(run, TEXT_STATE_TYPE)


# Scaling factor applied to image latents before training.
LATENT_SCALE = 0.18215


def latent_scale(latents: DataFrame, col: str = "latent", factor: float = LATENT_SCALE
                 ) -> DataFrame:
    """Multiply every latent value by the fixed scaling factor (same length, order)."""
    return latents.withColumn(
        "scaled", F.transform(F.col(col), lambda x: (x * F.lit(factor)).cast("float")))
