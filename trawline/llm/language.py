"""Compression-based language identification (Benedetto, Caglioti and Loreto, 2002).

Each language has a Zstandard raw-content dictionary of sample text. A text is compressed with every dictionary and
assigned the language with the smallest output, unless the runner-up is too close. Texts are first normalized to
lowercase words, then compressed in short blocks, since a long text would soon match itself better than any dictionary.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawline.llm.examples import uniform
from trawline.llm.texts import map_texts, normalize_letters, whole_text
from trawline.plans.ordering import top_k

UNDETERMINED = "und"
MIN_MARGIN = 0.02
TEXTS_PER_LANGUAGE = 1000
DICTIONARY_BYTES = 360_000
# Texts larger than this fraction of a dictionary are sampled only after all shorter texts have been used.
MIN_DICTIONARY_SHARE = 1 / 32
MAX_LANGUAGES = 500
BLOCK_BYTES = 1024
COMPRESSION_LEVEL = 5
# Set explicitly because, by default, this level tries fewer matches once a dictionary exceeds 256 KiB.
SEARCH_LOG = 5
# Softmax temperature: saving this many bytes makes one language e times as likely as another.
BYTES_PER_NAT = 2.0

_PREDICTION_TYPE = pa.struct(
    {
        "language": pa.string(),
        "closest": pa.string(),
        "margin": pa.float64(),
        "score": pa.float64(),
    }
)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    return [
        b" ".join(text.split())
        for text in normalize_letters(texts).cast(pa.large_binary()).to_pylist()
    ]


def _build_compressor(dictionary: bytes, largest: int) -> "zstandard.ZstdCompressor":
    """Build a compressor tuned for the `largest` dictionary size, so that results are comparable across languages."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=BLOCK_BYTES,
        dict_size=largest,
        min_match=4,
        search_log=SEARCH_LOG,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, ordered from most to least frequent language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        texts_per_language: int = TEXTS_PER_LANGUAGE,
        dictionary_bytes: int = DICTIONARY_BYTES,
    ) -> Self:
        """Fit the model on the `text` and `lang` columns. Rows with a null language or no letters are ignored.

        The sample is bounded: texts are added to a language's dictionary until it reaches `texts_per_language` texts
        or `dictionary_bytes` bytes. Texts are not truncated, so the last one may exceed the byte limit. Texts are
        deduplicated after normalization. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
        """
        labelled = docs.select("doc_id", "lang", "text").where(
            F.col("lang").isNotNull()
        )
        lang_counts = (
            labelled.groupBy("lang")
            .count()
            .orderBy(F.desc("count"), "lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"the lang column has more than {MAX_LANGUAGES} values")
        if not lang_counts:
            return cls({})

        # Downsample each language first so that only a small multiple of the sample size is shuffled.
        sample_rates = F.create_map(
            *[
                F.lit(x)
                for lang, n in lang_counts
                for x in (lang, 4.0 * texts_per_language / n)
            ]
        )
        downsampled = labelled.where(
            (uniform("doc_id") < sample_rates[F.col("lang")])
            & whole_text("text").rlike(r"\p{L}")
        )
        words = map_texts(
            lambda texts: pa.array(_normalize_texts(texts), pa.binary()),
            "binary",
            "text",
        )
        size = F.octet_length("words")
        sort_keys = [
            size > MIN_DICTIONARY_SHARE * dictionary_bytes,
            F.xxhash64("words"),
        ]
        ranked = top_k(
            downsampled.select("lang", words.alias("words")).distinct(),
            ["lang"],
            sort_keys,
            texts_per_language,
        )
        preceding_bytes = (
            F.sum(size).over(Window.partitionBy("lang").orderBy("rank")) - size
        )
        sample = (
            ranked.withColumn("filled", preceding_bytes)
            .where(F.col("filled") < dictionary_bytes)
            .toArrow()
            .sort_by("rank")
        )

        texts_by_lang = {
            lang: sample.filter(pc.field("lang") == lang)["words"].to_pylist()
            for lang, _ in lang_counts
        }
        return cls(
            {lang: b" ".join(texts) for lang, texts in texts_by_lang.items() if texts}
        )

    def identify(
        self, text: Column | str = "text", min_margin: float = MIN_MARGIN
    ) -> Column:
        """Return a struct of the predicted `language`, the `closest` language, its `margin` and a `score` in [0, 1].

        The margin is the closest language's relative reduction in compressed size over the runner-up. Below
        `min_margin` the prediction is rejected and `language` is `und`; ties go to the more frequent language. If the
        text has no letters or the model is empty, both languages are `und` and both numbers are 0. No shuffle is
        required.
        """
        languages = list(self.dictionaries)
        dictionaries = list(self.dictionaries.values())
        max_dict_size = max(map(len, dictionaries), default=0)

        def predict(words: bytes, compressors: list) -> tuple[str, str, float, float]:
            blocks = [
                words[start : start + BLOCK_BYTES]
                for start in range(0, len(words), BLOCK_BYTES)
            ]
            sizes = [
                sum(map(len, map(compressor.compress, blocks)))
                for compressor in compressors
            ]
            smallest, runner_up, *_ = *sorted(sizes), math.inf
            closest = languages[sizes.index(smallest)]
            margin = 1 - smallest / runner_up
            score = 1 / sum(
                math.exp((smallest - size) / BYTES_PER_NAT) for size in sizes
            )
            return (
                closest if margin >= min_margin else UNDETERMINED,
                closest,
                margin,
                score,
            )

        def predict_batch(texts: pa.Array) -> pa.Array:
            compressors = [
                _build_compressor(dictionary, max_dict_size)
                for dictionary in dictionaries
            ]
            can_predict = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
                compressors
            )
            fallback = UNDETERMINED, UNDETERMINED, 0.0, 0.0
            rows = zip(_normalize_texts(texts), can_predict)
            return pa.array(
                [
                    predict(b" %b " % words, compressors) if ok else fallback
                    for words, ok in rows
                ],
                _PREDICTION_TYPE,
            )

        return map_texts(
            predict_batch,
            "struct<language string, closest string, margin double, score double>",
            text,
        )
