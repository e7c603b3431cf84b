"""Merkle fingerprints of texts: equal roots mean equal texts, and differing branches show the edits.

The root covers sections, a section paragraphs, and a paragraph sentences. A paragraph is a line with
the blank lines after it. A section ends before a Markdown heading, and otherwise where a paragraph's
own hash says so. Borders therefore depend on the nearby text alone, and an edit leaves the branches
before and after it intact. The nodes of each level cover every character exactly once.
"""

import re
import struct
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

ROOT, SECTION, PARAGRAPH, SENTENCE = range(4)
PARAGRAPHS_PER_SECTION = 8
PARAGRAPH_PATTERN = re.compile(r"(?=.)[^\n]*(?:\n\s*)?", re.DOTALL)
# A stop inside a number or an address ends no sentence.
SENTENCE_PATTERN = re.compile(
    r"(?=.)(?:[^.!?。]++|[.!?]++(?=\w))*+[^\w\s]*\s*", re.DOTALL
)
HEADING_PATTERN = re.compile(r"#{1,6} ")

# A stored tree is its nodes in document order, parents first: the start of the hash, the characters covered, the level.
NODE_FORMAT = "<8sIB"
FINGERPRINT_TYPE = pa.struct({"root": pa.string(), "tree": pa.binary()})
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
COMPARISON_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": SPANS_TYPE, "added": SPANS_TYPE}
)

Subtree = tuple[bytes, int, bytes]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Per row: `doc_id` and the `fingerprint` of its text."""
    return docs.select("doc_id", fingerprint(col("text")).alias("fingerprint"))


def fingerprint(text: Column) -> Column:
    """The SHA-256 `root` of the text's tree in hex, and the whole `tree`. A null text is an empty one."""

    @arrow_udf("struct<root: string, tree: binary>")
    def build(values: pa.Array) -> pa.Array:
        trees = (
            _build_branch(ROOT, list(_build_sections(value.as_py())))
            for value in values
        )
        return pa.array(
            [(digest.hex(), nodes) for digest, _, nodes in trees], FINGERPRINT_TYPE
        )

    # Marked so that a fingerprint that is used several times is still built once.
    return build.asNondeterministic()(
        make_valid_utf8(coalesce(text.cast("string"), lit("")))
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compare two results of `fingerprint` without their texts. If either is null, so is the result.

    `removed` and `added` are the character ranges of the old and the new text that lie under no branch
    of the other. `likeness` is the share of both texts that lies in neither, and 1 for two empty
    texts. Text that only moved changes the root but is no edit.
    """
    spans = "array<struct<start: long, end: long>>"

    @arrow_udf(f"struct<likeness: double, removed: {spans}, added: {spans}>")
    def compare(before: pa.Array, after: pa.Array) -> pa.Array:
        pairs = zip(before.to_pylist(), after.to_pylist())
        return pa.array(
            [None if None in pair else _compare_trees(*pair) for pair in pairs],
            COMPARISON_TYPE,
        )

    return compare.asNondeterministic()(old["tree"], new["tree"])


def _build_branch(level: int, children: list[Subtree]) -> Subtree:
    """The hash, the size and the stored nodes of the branch over `children`."""
    digests, sizes, nodes = zip(*children) if children else ((), (), ())
    digest = sha256(b"".join([bytes([level]), *digests])).digest()
    size = sum(sizes)
    return (
        digest,
        size,
        b"".join([struct.pack(NODE_FORMAT, digest, size, level), *nodes]),
    )


def _build_leaf(sentence: str) -> Subtree:
    digest = sha256(b"%c%b" % (SENTENCE, sentence.encode())).digest()
    return (
        digest,
        len(sentence),
        struct.pack(NODE_FORMAT, digest, len(sentence), SENTENCE),
    )


def _build_sections(text: str) -> Iterator[Subtree]:
    pending: list[Subtree] = []
    for paragraph in PARAGRAPH_PATTERN.findall(text):
        if pending and (
            HEADING_PATTERN.match(paragraph)
            or pending[-1][0][0] % PARAGRAPHS_PER_SECTION == 0
        ):
            yield _build_branch(SECTION, pending)
            pending = []
        pending.append(
            _build_branch(
                PARAGRAPH, list(map(_build_leaf, SENTENCE_PATTERN.findall(paragraph)))
            )
        )
    if pending:
        yield _build_branch(SECTION, pending)


def _compare_trees(old: bytes, new: bytes) -> tuple[float, list, list]:
    old_nodes = list(struct.iter_unpack(NODE_FORMAT, old))
    new_nodes = list(struct.iter_unpack(NODE_FORMAT, new))
    removed = _find_changed_spans(old_nodes, new_nodes)
    added = _find_changed_spans(new_nodes, old_nodes)
    total = old_nodes[0][1] + new_nodes[0][1]
    return (
        1 - sum(end - start for start, end in removed + added) / max(total, 1),
        removed,
        added,
    )


def _find_changed_spans(
    nodes: list[tuple], others: list[tuple]
) -> list[tuple[int, int]]:
    """Descend into the branches that `others` lacks, and join the sentences found there into ranges."""
    shared = {digest for digest, _, _ in others}
    spans: list[tuple[int, int]] = []
    position, open_level = 0, SENTENCE
    for digest, size, level in nodes:
        if level > open_level:
            continue
        open_level = level if digest in shared else SENTENCE
        if digest not in shared and level == SENTENCE:
            start = spans.pop()[0] if spans and spans[-1][1] == position else position
            spans.append((start, position + size))
        if level == open_level:
            position += size
    return spans
