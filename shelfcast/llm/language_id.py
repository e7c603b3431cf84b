"""Language identification with bit-sliced Bloom filters over byte 4-grams.

Each language has a Bloom filter of its characteristic 4-grams. The filters are bit-sliced: each slot
holds one bit per language, so a single lookup returns a bitmask of all languages whose filter contains
a 4-gram. The prediction is the language with the most hits after correcting for its filter's false
positive rate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    make_valid_utf8,
    struct,
)

from shelfcast.llm import arrays
from shelfcast.llm.corpus import slice_by_bytes, map_text_batches, text_or_empty
from shelfcast.session import scratch_tables

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1024
NUM_PROBES = 3
SPACE_BYTE = ord(" ")
# Preserves lowercase ASCII letters and non-ASCII bytes, and maps every other byte to a space.
LETTER_TRANSLATION_TABLE = (
    np.where(
        arrays.build_byte_class_table(rb"[a-z\x80-\xFF]"), np.arange(256), SPACE_BYTE
    )
    .astype(np.uint8)
    .tobytes()
)


class LanguageFilters(NamedTuple):
    """A trained model. Its size depends only on the number of languages and slots."""

    languages: list[
        str
    ]  # Sorted by amount of training text, descending. The earlier language wins ties.
    planes: np.ndarray  # Bit b of planes[p, slot] belongs to language 8 * p + b.
    chance: np.ndarray  # False positive rate of each filter.

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's 4-grams in each language's filter, corrected for false positives."""
        ngrams, row_ids = _extract_ngrams(texts)
        probes = list(_probe_slots(ngrams, self.planes.shape[1]))
        bit_table = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        hits = []
        for plane in self.planes:
            masks = np.bitwise_and.reduce([plane.take(probe) for probe in probes])
            hits.append(
                np.bincount(row_ids * 256 + masks, minlength=256 * len(texts)).reshape(
                    -1, 256
                )
                @ bit_table
            )
        ngram_counts = np.maximum(np.bincount(row_ids, minlength=len(texts)), 1)[
            :, None
        ]
        hit_rates = np.hstack(hits)[:, : len(self.languages)] / ngram_counts
        return np.clip(
            (hit_rates - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1
        )


def train_filters(
    docs: DataFrame,
    min_share: float = 2e-6,
    min_ratio: float = 0.125,
    slots: int = 1 << 20,
) -> LanguageFilters:
    """Train filters on the `text` and `lang` of all `docs`. Rows with no language or no letters are ignored.

    A 4-gram is characteristic of a language if it makes up at least `min_share` of that language's 4-grams,
    which bounds a filter's entries, and is at least `min_ratio` times as frequent there as in any other language.
    """

    def count_ngrams(batch: pa.RecordBatch) -> dict:
        ngrams, row_ids = _extract_ngrams(batch["text"])
        encoded_langs = pc.dictionary_encode(batch["lang"])
        keys = np.sort(
            (encoded_langs.indices.to_numpy().astype(np.int64) << 32)[row_ids] | ngrams
        )
        run_starts = np.flatnonzero(arrays.run_start_mask(keys))
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts]
        return {
            "lang": encoded_langs.dictionary.take(keys >> 32),
            "gram": keys & 0xFFFFFFFF,
            "count": counts,
        }

    def build_bloom_filter(lang_ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(slots, bool)
        bits[
            np.concatenate(list(_probe_slots(lang_ngrams["gram"].to_numpy(), slots)))
        ] = True
        return pa.table(
            {"lang": lang_ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    labelled_docs = docs.select(
        col("lang").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    ).dropna()
    partial_counts = map_text_batches(
        labelled_docs, count_ngrams, "lang string, gram long, count long"
    )
    with scratch_tables(docs.sparkSession) as materialize:
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        totals = dict(counts.groupBy("lang").sum("count").take(MAX_LANGUAGES + 1))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"More than {MAX_LANGUAGES} distinct languages")
        totals_map = create_map(
            *(lit(part) for entry in totals.items() for part in entry)
        ).cast("map<string, long>")
        share = col("count") / totals_map[col("lang")]
        frequent_ngrams = counts.filter(share >= min_share).withColumn(
            "top", F.max(share).over(Window.partitionBy("gram"))
        )
        selected_ngrams = frequent_ngrams.filter(
            share >= min_ratio * col("top")
        ).select("lang", "gram")
        filters = dict(
            selected_ngrams.groupBy("lang")
            .applyInArrow(build_bloom_filter, "lang string, bits binary")
            .collect()
        )

    languages = sorted(totals, key=lambda language: (-totals[language], language))
    planes = np.zeros((len(languages) // 8 + 1, slots), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for index, language in enumerate(languages):
        if language in filters:
            bits = np.unpackbits(
                np.frombuffer(filters[language], np.uint8), count=slots
            )
            planes[index // 8] |= bits << index % 8
            false_positive_rates[index] = bits.mean() ** NUM_PROBES
    return LanguageFilters(languages, planes, false_positive_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred`, and fraction of matching 4-grams as `score`.

    A text that is null or has no letters gets "und" with score 0, as does every text if the model has no languages.
    """
    return docs.select("doc_id", _predict_language(filters).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_identified_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score` for a trained language, with `lang` set to it.

    If the model has no languages, no prediction is possible and all rows containing a letter are returned unchanged.
    """
    if not filters.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    predictions = docs.select(
        struct("*").alias("document"), _predict_language(filters).alias("verdict")
    )
    accepted = predictions.filter(
        (col("verdict.lang_pred") != UNDETERMINED_LANGUAGE)
        & (col("verdict.score") >= min_score)
    )
    document = col("document").withField("lang", col("verdict.lang_pred"))
    return accepted.select(document.alias("document")).select("document.*")


def _predict_language(filters: LanguageFilters) -> Column:
    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        # The last column represents "und", which argmax selects only if the model has no languages.
        scores = np.zeros((len(texts), len(filters.languages) + 1))
        for rows in slice_by_bytes(texts, 1 << 17):
            scores[rows, :-1] = filters.shares(texts[rows])
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best = np.where(has_letter, scores.argmax(axis=1), len(filters.languages))
        columns = [
            pa.array([*filters.languages, UNDETERMINED_LANGUAGE]).take(best),
            scores[np.arange(len(best)), best],
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return predict.asNondeterministic()(make_valid_utf8(text_or_empty()))


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte 4-grams and their row indices, after lowercasing and surrounding words with single spaces."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    data, offsets = arrays.flatten_bytes(padded)
    letters = np.frombuffer(
        data.tobytes().translate(LETTER_TRANSLATION_TABLE), np.uint8
    )
    keep_mask = (letters != SPACE_BYTE) | arrays.run_start_mask(letters)
    keep_mask[offsets[:-1]] = True
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    letters = np.append(letters[keep_mask], np.zeros(3, np.uint8))

    is_valid_start = np.ones(offsets[-1], bool)
    for bytes_from_end in (1, 2, 3):
        is_valid_start[np.maximum(offsets[1:] - bytes_from_end, offsets[:-1])] = False
    ngrams = np.ndarray(len(is_valid_start), "<u4", letters, strides=(1,)).copy()[
        is_valid_start
    ]
    return ngrams, np.repeat(np.arange(len(texts)), np.maximum(np.diff(offsets) - 3, 0))


def _probe_slots(ngrams: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    """Yield the Bloom filter slot of each 4-gram, one array per probe."""
    hashes = arrays.mix64(ngrams.astype(np.uint64))
    for _ in range(NUM_PROBES):
        yield ((hashes >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).view(
            np.int64
        )
        hashes = hashes * arrays.GOLDEN_RATIO_64
