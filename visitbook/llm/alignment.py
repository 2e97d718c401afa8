"""Token alignment between two tokenizers over a corpus, for cross-tokenizer distillation or model transfer.

Documents are deduplicated with a shuffle on the full text, so each distinct text is tokenized and aligned only once.
Its links are then weighted by its document count, and its metrics are joined back to its documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitbook.llm.blocks import map_table_blocks
from visitbook.llm.corpus import split_batches, select_texts
from visitbook.llm.piece_encoding import SentencePieceEncoder
from visitbook.llm.token_paths import BOTH_END, Aligner, AlignmentPaths, encode_id_pairs
from visitbook.llm.tokenizing import (
    ENCODED_BYTES_AT_ONCE,
    LibraryEncoder,
    cache_per_worker,
)
from visitbook.operators.joins import join_lookup
from visitbook.workspace import frees_scratch, materialize

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_LINKS_AT_ONCE = 1 << 19
_BYTES_PER_PAIR = 17


@dataclass(frozen=True)
class Alignment:
    """The alignment of tokenizers A and B over a corpus. See ``token_paths`` for links, groups and steps.

    ``texts`` is a materialized table with one row per distinct text: its ``text_key``, its document ``count``, and
    the binary columns ``a_ids``, ``b_ids`` and ``steps``. ``id_types`` holds the dtypes of the two id columns.
    """

    docs: DataFrame
    texts: DataFrame
    id_types: tuple[np.dtype, np.dtype]

    @frees_scratch
    def pair_counts(self) -> DataFrame:
        """Return the link ``count`` of each linked (``a_id``, ``b_id``) pair over all documents, including duplicates.

        ``is_best`` flags the most frequent pairs for each B id, including all ties.
        """

        def count_weighted_pairs(batch: pa.RecordBatch, paths: AlignmentPaths) -> dict:
            pairs, pair_indices = paths.links()
            counts = np.zeros(len(pairs), np.int64)
            np.add.at(
                counts,
                pair_indices,
                np.repeat(batch["count"].to_numpy(), np.diff(paths.steps.bounds)),
            )
            return {
                "a_id": (pairs >> 32).astype(np.int32),
                "b_id": pairs.astype(np.int32),
                "count": counts,
            }

        partial_counts_df = self._per_portion(
            count_weighted_pairs, "a_id int, b_id int, count long"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
        )
        # Safe to broadcast: at most one row per entry in B's vocabulary.
        max_counts_df = F.broadcast(
            counts_df.groupBy("b_id").agg(F.max("count").alias("highest"))
        )
        return counts_df.join(max_counts_df, "b_id").selectExpr(
            "a_id", "b_id", "count", "count = highest AS is_best"
        )

    def vocabulary_map(self) -> DataFrame:
        """Return each observed ``b_id`` with its ``n_links``, its linked ``a_ids`` and their ``weights``.

        A weight is that A id's fraction of the links, so B's embeddings can be initialized as weighted means of A's.
        Ids are sorted by descending weight, then ascending id. List length is bounded by A's vocabulary size,
        regardless of corpus size.
        """
        sorted_links = F.sort_array(
            F.collect_list(F.struct((-F.col("count")).alias("order"), "a_id", "count"))
        )
        per_id_df = (
            self.pair_counts()
            .groupBy("b_id")
            .agg(F.sum("count").alias("n_links"), sorted_links.alias("partners"))
        )
        weights = F.transform("partners.count", lambda count: count / F.col("n_links"))
        return per_id_df.select(
            "b_id",
            "n_links",
            F.col("partners.a_id").alias("a_ids"),
            weights.alias("weights"),
        )

    def measures(self) -> DataFrame:
        """Compute the ``MEASURES`` for each ``text_key``.

        These are the numbers of A tokens, B tokens, groups, links and links whose pair is flagged ``is_best``, and the
        sum of the links' pair counts. The pair counts table is bounded by the vocabulary sizes and broadcast in blocks.
        """

        def compute_block_metrics(block: Broadcast[pa.Table]) -> DataFrame:
            get_lookup = cache_per_worker(
                self.texts.sparkSession, lambda: _PairLookup(block.value)
            )

            def compute_batch_metrics(
                batch: pa.RecordBatch, paths: AlignmentPaths
            ) -> dict:
                (pairs, pair_indices), steps = paths.links(), paths.steps
                sums = [
                    steps.totals(pair_values[pair_indices])
                    for pair_values in get_lookup().find(pairs)
                ]
                n_a, n_b, n_links = (
                    np.diff(ragged_array.bounds) for ragged_array in paths
                )
                sizes = [n_a, n_b, steps.totals(steps.values == BOTH_END), n_links]
                return {
                    "text_key": batch["text_key"],
                    **dict(zip(MEASURES, [*sizes, *sums])),
                }

            return self._per_portion(
                compute_batch_metrics,
                f"text_key binary, {', '.join(f'{name} long' for name in MEASURES)}",
            )

        per_block_df = map_table_blocks(
            self.pair_counts(), ["a_id", "b_id"], _BYTES_PER_PAIR, compute_block_metrics
        )
        agg_exprs = [
            (F.sum if name in ("n_best", "count_sum") else F.max)(name).alias(name)
            for name in MEASURES
        ]
        return per_block_df.groupBy("text_key").agg(*agg_exprs)

    def groups(self) -> DataFrame:
        """Return each ``text_key`` with its ``groups`` formatted as decimal ids, such as ``a1,a2|b1;a3|b2,b3``."""

        def format_groups(batch: pa.RecordBatch, paths: AlignmentPaths) -> dict:
            return {"text_key": batch["text_key"], "groups": paths.group_texts()}

        return self._per_portion(format_groups, "text_key binary, groups string")

    def per_document(self, per_text_df: DataFrame) -> DataFrame:
        """Join a table keyed by ``text_key`` back to the documents, returning ``doc_id`` and its non-key columns."""
        doc_keys_df = self.docs.select("doc_id", _text_hash_key())
        duplicated_texts_df = self.texts.filter("count > 1")
        return join_lookup(
            doc_keys_df,
            materialize(per_text_df),
            ["text_key"],
            "inner",
            duplicated_texts_df,
        ).drop("text_key")

    def _per_portion(
        self, batch_fn: Callable[[pa.RecordBatch, AlignmentPaths], dict], schema: str
    ) -> DataFrame:
        id_types = self.id_types

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _LINKS_AT_ONCE, "steps"):
                yield pa.record_batch(
                    batch_fn(batch, AlignmentPaths.from_columns(batch, id_types))
                )

        return self.texts.mapInArrow(map_batches, schema)


def align_tokenizers(
    docs_df: DataFrame, byte_level_path: str, sentencepiece_path: str
) -> Alignment:
    """Align a byte-level ``tokenizers`` file (A) with a SentencePiece model (B) over a materialized document table.

    Both tokenizers see the text with a leading space and treat special token strings as plain text. Texts are never
    truncated. A text that is null or empty, or does not round-trip byte for byte through both tokenizers, has no
    tokens: its metrics are 0 and its groups are empty. Rows with a duplicate or null id are treated as ordinary
    documents. Other columns are ignored, and empty input produces empty results.
    """
    tokenizer_json = Path(byte_level_path).read_text("utf-8")
    model_bytes = Path(sentencepiece_path).read_bytes()

    def build_encoders() -> tuple[LibraryEncoder, SentencePieceEncoder]:
        return LibraryEncoder(
            tokenizer_json, special_as_text=True
        ), SentencePieceEncoder(model_bytes)

    docs_df, get_aligner = select_texts(docs_df), cache_per_worker(
        docs_df.sparkSession, lambda: Aligner(*build_encoders())
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODED_BYTES_AT_ONCE):
            paths = get_aligner().paths(batch["text"])
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"],
                    "count": batch["count"],
                    **paths.columns(),
                }
            )

    # Duplicates are aggregated map-side first, so even a text that makes up a third of the corpus causes no skew.
    distinct_df = (
        docs_df.groupBy("text").count().select(_text_hash_key(), "count", "text")
    )
    aligned_df = distinct_df.mapInArrow(
        align_batches,
        "text_key binary, count long, a_ids binary, b_ids binary, steps binary",
    )
    return Alignment(
        docs_df,
        materialize(aligned_df, compression="zstd"),
        tuple(encoder.id_type for encoder in build_encoders()),
    )


def _text_hash_key() -> Column:
    """Return the text's SHA-256 as a join key, to avoid shuffling the full text again. Null maps to empty bytes."""
    return F.coalesce(F.unhex(F.sha2("text", 256)), F.lit(b"")).alias("text_key")


class _PairLookup:
    """One block of the pair counts, sorted for binary search."""

    def __init__(self, block: pa.Table):
        pairs = encode_id_pairs(block["a_id"].to_numpy(), block["b_id"].to_numpy())
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._columns = [
            np.pad(block[name].to_numpy()[order], (0, 1))
            for name in ("is_best", "count")
        ]

    def find(self, pairs: np.ndarray) -> list[np.ndarray]:
        """Look up ``is_best`` and ``count`` for the given pairs. Pairs not in this block get false and 0."""
        indices = np.searchsorted(self._pairs, pairs)
        indices[self._pairs[indices] != pairs] = -1
        return [column[indices] for column in self._columns]
