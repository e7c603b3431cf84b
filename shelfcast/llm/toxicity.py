"""Toxicity scoring with gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are the density of abusive words, their proximity to second-person pronouns, and the rates of
uppercase, punctuation and obfuscated spellings. Abusive words come from a short English list and from
a lexicon of words and stems learned from the labels, which lets the model generalize to any language.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from shelfcast.llm import arrays
from shelfcast.llm.corpus import map_text_batches, select_texts
from shelfcast.session import MaterializeFn, scratch_tables

# Common English insults and obscenities.
INSULTS = """
    asshole bastard bitch bullshit clown coward creep cretin degenerate dick disgusting dumb dumbass filth fool freak
    fuck fucking garbage idiot idiotic idiots ignorant imbecile jerk liar loser losers moron morons pathetic pig prick
    scum scumbag shit slut stupid trash ugly useless vermin whore worthless
""".split()
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself u ur tu toi vous votre du dich dir dein deine euch tú usted vosotros".split()
# Maps leetspeak digits and symbols back to letters.
LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
OBFUSCATION_PATTERN = r"\pL[0-9@$*]+\pL|^[013457]\pL\pL|" + "|".join(
    letter * 3 for letter in "abcdefghijklmnopqrstuvwxyz"
)
REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")

WORD_BYTE_CLASSES = arrays.build_byte_class_table(rb"[0-9A-Za-z@$*\x80-\xFF]")
# Uppercase letters, exclamation and question marks, and all ASCII punctuation.
FEATURE_BYTE_CLASSES = [
    arrays.build_byte_class_table(pattern)
    for pattern in (rb"[A-Z]", rb"[!?]", rb"[!-/:-@\[-`{-~]")
]
# Minimum word score per tier. A score is a lower bound on toxicity probability, scaled from base rate (0) to certainty (1).
TIER_THRESHOLDS = np.array([0.15, 0.3, 0.5, 0.7, 0.85, 0.95])
# Prefixes of these lengths are learned alongside whole words, so that inflected forms share statistics.
STEM_LENGTHS = (4, 5, 6)
CALIBRATION_PARTS = 4
EXAMPLES_PER_TASK = 20_000


class Lexicon(NamedTuple):
    """Words and stems with their toxic and total document frequencies in the training set."""

    counts: pa.Table
    base_rate: float


class ToxicityModel(NamedTuple):
    """A trained toxicity model. `stages` is None if the training data had fewer than two classes."""

    lexicon: Lexicon
    stages: PipelineModel | None


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    lexicon_size: int = 50_000,
    trees: int = 20,
    max_depth: int = 4,
) -> ToxicityModel:
    """Train a toxicity model on the documents labeled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_examples` labels are used, sampled by a hash of the id. Other label values and labels
    without an id or a document are ignored. Identical texts are deduplicated into one example, which is
    toxic if any of its labels is. A quarter of the examples is held out for calibration, unless that
    would leave either split with only one class.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).filter(col("toxic").isin(0, 1))
    valid_labels = (
        valid_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    with scratch_tables(docs.sparkSession) as materialize:
        hash_bucket = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
        sampled_labels = broadcast(
            valid_labels.filter(hash_bucket < max_examples)
            .orderBy(hash_bucket, "doc_id")
            .limit(max_examples)
        )
        labeled_docs = _select_valid_utf8_texts(docs).join(sampled_labels, "doc_id")
        examples = materialize(
            labeled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        total_count, toxic_count = examples.agg(
            F.count("*"), count_if(col("toxic") == 1)
        ).first()
        if toxic_count in (0, total_count):
            return ToxicityModel(
                Lexicon(pa.table({}), toxic_count / max(total_count, 1)), None
            )
        lexicon = _learn_lexicon(examples, toxic_count / total_count, lexicon_size)
        fold = pmod(xxhash64("text"), lit(CALIBRATION_PARTS)).alias("part")
        features = extract_text_features(
            examples.select(fold, "text", "toxic"), lexicon, own_labels=True
        )
        return ToxicityModel(
            lexicon,
            _fit_calibrated_forest(
                features, total_count, trees, max_depth, materialize
            ),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the calibrated probability that its text is toxic.

    Null or empty text is scored with all features set to 0. A model trained on a single class always
    predicts that class, and a model trained on no examples predicts 0.
    """
    if model.stages is None:
        return select_texts(docs).select(
            "doc_id", lit(model.lexicon.base_rate).alias("score")
        )
    features = extract_text_features(
        _select_valid_utf8_texts(docs), model.lexicon
    ).withColumn("features", array_to_vector("features"))
    return model.stages.transform(features).select("doc_id", "score")


def extract_text_features(
    df: DataFrame, lexicon: Lexicon, own_labels: bool = False
) -> DataFrame:
    """Replace the `text` column of `df` with a `features` array.

    Set `own_labels` when `df` is the data the lexicon was learned from. Features then use leave-one-out
    counts to avoid target leakage, so the trees see the lexicon as it behaves on unseen text.
    """
    passthrough_columns = [(name, dtype) for name, dtype in df.dtypes if name != "text"]

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        matrix = _compute_features(
            batch["text"], lexicon, batch["toxic"].to_numpy() if own_labels else None
        )
        features = arrays.to_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )
        return {
            **{name: batch[name] for name, _ in passthrough_columns},
            "features": features,
        }

    return map_text_batches(
        df,
        featurize_batch,
        ", ".join([*map(" ".join, passthrough_columns), "features array<double>"]),
    )


def _select_valid_utf8_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def _wilson_score_above_base_rate(toxic_count, total_count, base_rate: float):
    """Return the normalized excess of a word's Wilson lower bound on toxicity over the base rate. Accepts arrays or columns."""
    lower_bound = (
        toxic_count
        + 2
        - 2
        * (toxic_count * (total_count - toxic_count) / (total_count + 1e-9) + 1) ** 0.5
    ) / (total_count + 4)
    return (lower_bound - base_rate) / (1 - base_rate)


def _learn_lexicon(examples: DataFrame, base_rate: float, max_size: int) -> Lexicon:
    def count_terms(batch: pa.RecordBatch) -> dict:
        words = _NormalizedWords(batch["text"])
        terms, codes = words.forms()
        doc_term_pairs = np.sort(
            arrays.offsets_to_segment_ids(words.offsets) << 32 | codes, axis=None
        )
        doc_term_pairs = doc_term_pairs[arrays.run_start_mask(doc_term_pairs)]
        term_ids = doc_term_pairs & 0xFFFFFFFF
        is_toxic = batch["toxic"].to_numpy()[doc_term_pairs >> 32] == 1
        toxic_counts, total_counts = (
            np.bincount(ids, minlength=len(terms))
            for ids in (term_ids[is_toxic], term_ids)
        )
        return {"word": terms, "toxic": toxic_counts, "total": total_counts}

    partial_counts = map_text_batches(
        examples, count_terms, "word string, toxic long, total long"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    # Leave-one-out training also needs the words that only reach a tier when a non-toxic text is excluded.
    best_case_score = _wilson_score_above_base_rate(
        col("toxic"), greatest(col("total") - 1, "toxic"), base_rate
    )
    top_terms = (
        counts.filter(best_case_score >= TIER_THRESHOLDS[0])
        .orderBy(best_case_score.desc(), "word")
        .limit(max_size)
    )
    return Lexicon(top_terms.toArrow(), base_rate)


def _fit_calibrated_forest(
    features: DataFrame,
    num_examples: int,
    trees: int,
    max_depth: int,
    materialize: MaterializeFn,
) -> PipelineModel:
    num_partitions = num_examples // EXAMPLES_PER_TASK + 1
    examples = (
        materialize(features)
        .coalesce(num_partitions)
        .withColumn("features", array_to_vector("features"))
    )
    is_calibration = col("part") == 0
    train_df = examples.filter(~is_calibration)
    calibration_df = examples.filter(is_calibration)
    if examples.select(is_calibration, "toxic").distinct().count() < 4:
        train_df = calibration_df = examples
    gbt = GBTClassifier(
        labelCol="toxic",
        predictionCol="vote",
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.2,
        seed=1,
    )
    gbt_model = gbt.fit(train_df)
    isotonic = IsotonicRegression(
        featuresCol="probability",
        featureIndex=1,
        labelCol="toxic",
        predictionCol="score",
    )
    return PipelineModel([gbt_model, isotonic.fit(gbt_model.transform(calibration_df))])


class _NormalizedWords:
    """The lowercased, deobfuscated tokens of a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        tokens, self.offsets = arrays.split_tokens(texts, WORD_BYTE_CLASSES)
        encoded = pc.dictionary_encode(tokens)
        raw_words = pc.ascii_trim(encoded.dictionary.cast(pa.string()), "@$*")
        indices = encoded.indices.to_numpy()
        lowercased = pc.utf8_lower(raw_words)
        is_obfuscated = pc.match_substring_regex(lowercased, OBFUSCATION_PATTERN)
        deobfuscated = [
            REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(LEETSPEAK_TABLE))
            for word in lowercased.filter(is_obfuscated).to_pylist()
        ]
        normalized = pc.dictionary_encode(
            pc.replace_with_mask(
                lowercased, is_obfuscated, pa.array(deobfuscated, pa.string())
            )
        )
        self.spellings = normalized.dictionary
        self.codes = normalized.indices.to_numpy()[indices]
        self.is_disguised = is_obfuscated.to_numpy(zero_copy_only=False)[indices]
        self.is_shouted = pc.utf8_is_upper(raw_words).to_numpy(zero_copy_only=False)[
            indices
        ]

    def forms(self) -> tuple[pa.Array, np.ndarray]:
        """Return the vocabulary of words and stems, and each token's indices into it: for the whole word and each stem."""
        stems = [
            pc.utf8_replace_slice(self.spellings, length, 2**31, "-")
            for length in STEM_LENGTHS
        ]
        encoded = pc.dictionary_encode(pa.concat_arrays([self.spellings, *stems]))
        return encoded.dictionary, encoded.indices.to_numpy().reshape(
            len(stems) + 1, -1
        ).take(self.codes, axis=1)

    def among(self, words: list[str]) -> np.ndarray:
        """Return a boolean mask of the tokens that are in `words`."""
        return pc.is_in(self.spellings, pa.array(words)).to_numpy(zero_copy_only=False)[
            self.codes
        ]


def _compute_features(
    texts: pa.Array, lexicon: Lexicon, own_labels: np.ndarray | None
) -> np.ndarray:
    words = _NormalizedWords(texts)
    row_ids = arrays.offsets_to_segment_ids(words.offsets)
    n_words = np.diff(words.offsets)
    terms, codes = words.forms()
    lexicon_indices = (
        pc.index_in(terms, lexicon.counts["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()[codes]
    )
    form_indices, token_indices = np.nonzero(lexicon_indices >= 0)
    toxic_counts, total_counts = (
        lexicon.counts[name].to_numpy()[lexicon_indices[form_indices, token_indices]]
        for name in ("toxic", "total")
    )
    if own_labels is not None:
        toxic_counts = toxic_counts - own_labels[row_ids[token_indices]]
        total_counts = total_counts - 1
    token_scores = np.zeros(len(row_ids))
    np.maximum.at(
        token_scores,
        token_indices,
        _wilson_score_above_base_rate(toxic_counts, total_counts, lexicon.base_rate),
    )

    def count_per_text(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_ids[positions], weights, minlength=len(texts))

    insults = np.flatnonzero(words.among(INSULTS))
    pronouns = np.flatnonzero(words.among(SECOND_PERSON_PRONOUNS))
    tiers = [np.flatnonzero(token_scores >= threshold) for threshold in TIER_THRESHOLDS]
    abusive = np.union1d(insults, tiers[len(TIER_THRESHOLDS) // 2 - 1])
    hit_counts = [
        *map(count_per_text, (insults, abusive, *tiers)),
        count_per_text(abusive, _inverse_nearest_distance(abusive, pronouns, row_ids)),
    ]
    style_selectors = (
        pronouns,
        words.is_shouted,
        words.is_disguised,
        abusive[words.is_disguised[abusive]],
    )
    word_rates = [
        count / np.maximum(n_words, 1)
        for count in (*hit_counts, *map(count_per_text, style_selectors))
    ]

    data, offsets = arrays.flatten_bytes(texts)
    byte_positions = (
        np.flatnonzero(
            np.frombuffer(data.tobytes().translate(byte_class.tobytes()), bool)
        )
        for byte_class in FEATURE_BYTE_CLASSES
    )
    byte_rates = [
        np.diff(np.searchsorted(positions, offsets)) / np.maximum(np.diff(offsets), 1)
        for positions in byte_positions
    ]
    return np.column_stack([np.log1p(n_words), *hit_counts, *word_rates, *byte_rates])


def _inverse_nearest_distance(
    positions: np.ndarray, targets: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return the inverse token distance from each position to the nearest target in the same text, or 0 if there is none."""
    if not len(targets):
        return np.zeros(len(positions))
    nearest = targets[
        np.clip(np.searchsorted(targets, positions) + [[-1], [0]], 0, len(targets) - 1)
    ]
    return (
        (row_ids[nearest] == row_ids[positions])
        / np.maximum(np.abs(nearest - positions), 1)
    ).max(axis=0)
