"""Compression-based language identification.

Each language has a raw-content zstandard dictionary built from the words with the highest document
frequency. A text is compressed with every dictionary, and the language with the smallest output is
predicted; ties are broken by name. The prediction is rejected if the runner-up is too close.

Texts with no letters, including null and empty ones, are labelled ``und`` with score 0, as are all
texts if there are no dictionaries. Rows with a null ``lang`` are excluded from training.
"""

from collections.abc import Mapping

import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.errors import DataQualityError
from riskloom.llm.batches import Columns, map_texts
from riskloom.llm.frames import sample_per_class, text_or_empty

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2_000
DICTIONARY_BYTES = 110_000
MAX_LANGUAGES = 500
MIN_MARGIN = 0.02

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
_COMPRESSION_LEVEL = 5

# Compress long texts in chunks so that matches come from the dictionary rather than earlier text.
_PART_BYTES = 4096


def train_dictionaries(
    labelled_docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    dictionary_bytes: int = DICTIONARY_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Train one dictionary per ``lang`` on at most ``docs_per_language`` hash-sampled documents.

    Words with the highest document frequency go last, where back-references to them are cheapest.
    """
    training_docs = labelled_docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", "lang", "text"
    )
    languages = (
        training_docs.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise DataQualityError(
            f"lang has more than max_languages = {max_languages} values"
        )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    entries = F.sort_array(F.collect_list(F.struct("bytes_so_far", "word")), asc=False)
    contents = (
        sample_per_class(training_docs, "lang", docs_per_language)
        .select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn(
            "bytes_so_far", F.sum(F.octet_length("word") + 1).over(frequency_window)
        )
        .filter(F.col("bytes_so_far") <= dictionary_bytes)
        .groupBy("lang")
        .agg(F.array_join(entries["word"], " "))
    )
    content_by_lang = dict(contents.collect())
    return {
        row.lang: content_by_lang.get(row.lang, "").encode()
        for row in sorted(languages)
    }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content.center(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=dictionary)


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``(doc_id, best_lang, margin, score, accepted_lang)`` for every row.

    ``margin`` is the best language's reduction in compressed size relative to the runner-up. If it
    is below ``min_margin``, ``score`` is below 0.5 and ``accepted_lang`` is ``und``.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def predict_batch(texts: list[bytes]) -> Columns:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dicts.value.items()
        }

        def predict_language(text: bytes) -> tuple[str, float]:
            data = " ".join(
                regex.findall(_WORD_PATTERN, text.decode(errors="replace").lower())
            ).encode()
            if not data or not compressors:
                return UNDETERMINED, 0.0
            chunks = [
                data[offset : offset + _PART_BYTES]
                for offset in range(0, len(data), _PART_BYTES)
            ]
            (best_size, best_lang), *others = sorted(
                (sum(len(compressor.compress(chunk)) for chunk in chunks), lang)
                for lang, compressor in compressors.items()
            )
            return best_lang, 1 - best_size / others[0][0] if others else 1.0

        return dict(zip(["best_lang", "margin"], zip(*map(predict_language, texts))))

    margin = F.col("margin")
    score = F.coalesce(F.try_divide(margin, margin + min_margin), F.lit(0.0))
    accepted_lang = F.when(margin >= min_margin, F.col("best_lang")).otherwise(
        UNDETERMINED
    )
    predictions = map_texts(docs, predict_batch, "best_lang string, margin double")
    return predictions.withColumns({"score": score, "accepted_lang": accepted_lang})
