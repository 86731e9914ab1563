"""Token totals by source, language and tokenizer version, updated incrementally from batches of changes.

The ledger stores signed *entries*. An insert appends a document's counts, a delete appends the negated
counts, and an update appends both. All measures are additive, so a batch changes the totals by the sum of
its entries: existing texts are never retokenized, and reading the totals does not scan any documents.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    bool_or,
    col,
    collect_set,
    expr,
    inline,
    lit,
    octet_length,
    shiftright,
    struct,
    zeroifnull,
)

from loadprint.llm.expressions import make_struct
from loadprint.llm.json_tokenizer import JsonTokenizer
from loadprint.llm.piece_model import PieceModel
from loadprint.llm.text_batches import TextKernel, map_texts
from loadprint.operators.skew import broadcast_if_small
from loadprint.sources.batches import BatchTable
from loadprint.storage import materialize, scratch_tables, create_small_dataframe

GROUP_KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_bytes", "n_tokens")
_ENTRY_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer_version string, "
    "n_docs bigint, n_bytes bigint, n_tokens bigint"
)
# Approximate limit on the number of doc_id ranges used to look up a batch's existing entries.
_MAX_ID_RANGES = 128


def count_tokens(
    docs: DataFrame, tokenizers: Mapping[str, JsonTokenizer | PieceModel]
) -> DataFrame:
    """Count tokens, returning one row per input row and tokenizer.

    The columns are ``doc_id``, ``source``, ``lang``, ``n_bytes``, ``tokenizer_version`` and ``n_tokens``.
    ``tokenizers`` maps version names to tokenizers. Texts are not truncated and no BOS or EOS tokens
    are added, so a null or empty text has zero tokens.
    """

    def create_kernel() -> TextKernel:
        encoders = [tokenizer.encoder() for tokenizer in tokenizers.values()]
        return lambda texts: [
            encode(texts).value_lengths().cast(pa.int64()) for encode in encoders
        ]

    keep_cols = ["doc_id", "source", "lang", "n_bytes"]
    docs_with_size = docs.select(
        "doc_id",
        "source",
        "lang",
        "text",
        zeroifnull(octet_length("text")).alias("n_bytes"),
    )
    counts = map_texts(
        docs_with_size,
        create_kernel,
        ", ".join(f"tokens_{i} bigint" for i in range(len(tokenizers))),
        keep_cols,
    )
    version_counts = [
        make_struct(tokenizer_version=lit(name), n_tokens=col(f"tokens_{i}"))
        for i, name in enumerate(tokenizers)
    ]
    return counts.select(*keep_cols, inline(array(*version_counts)))


class TokenLedger:
    """Incrementally maintained corpus totals, stored in ``folder``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._entries = _AdditiveTable(
            spark, f"{folder}/entries", ["doc_id", *GROUP_KEYS]
        )
        self._deltas = _AdditiveTable(spark, f"{folder}/deltas", GROUP_KEYS)

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch exactly once and return whether it was new. Batch ids must be consecutive from 0.

        The ``doc_id`` values in ``deleted`` are removed first, across all tokenizer versions; unknown ids
        are ignored. ``counts``, as returned by :func:`count_tokens`, is then upserted by document and version.
        Rows with duplicate ids are all counted and later replaced together. Rows with a null id are counted
        but can never be updated or deleted. A null source or language forms its own group.

        A batch takes effect atomically once its entries are written. Retry the commit if it is interrupted
        or its outcome is unknown.
        """
        last_batch_id = self._entries.last_batch()
        if not 0 <= batch_id <= last_batch_id + 1:
            raise ValueError(f"The next batch is {last_batch_id + 1}, not {batch_id}")
        if batch_id > last_batch_id:
            with scratch_tables(self._spark):
                self._entries.add(
                    batch_id,
                    self._signed_entries(
                        counts, deleted, has_history=last_batch_id >= 0
                    ),
                )
        self._deltas.add(max(batch_id, last_batch_id), self._unposted_entries())
        self._entries.compact()
        self._deltas.compact()
        return batch_id > last_batch_id

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_bytes`` and ``n_tokens`` for each source, language and version with documents."""
        parts = [create_small_dataframe(self._spark, [], _ENTRY_SCHEMA)]
        if self._deltas.last_batch() >= 0:
            parts.append(self._deltas.rows())
        if self._entries.last_batch() > self._deltas.last_batch():
            parts.append(self._unposted_entries())
        return _compute_net_totals(
            reduce(
                DataFrame.union, (part.select(*GROUP_KEYS, *MEASURES) for part in parts)
            ),
            GROUP_KEYS,
        )

    def _unposted_entries(self) -> DataFrame:
        return self._entries.rows().filter(col("batch") > self._deltas.last_batch())

    def _signed_entries(
        self, counts: DataFrame | None, deleted: DataFrame | None, has_history: bool
    ) -> DataFrame:
        inserts = create_small_dataframe(self._spark, [], _ENTRY_SCHEMA)
        if counts is not None:
            typed_counts = counts.select(
                "doc_id", *GROUP_KEYS, lit(1).alias("n_docs"), "n_bytes", "n_tokens"
            ).to(inserts.schema)
            inserts = materialize(typed_counts.fillna(0, MEASURES), "counts")
        if not has_history:
            return inserts

        changes = inserts.select(
            "doc_id", "tokenizer_version", lit(False).alias("deleted")
        )
        if deleted is not None:
            changes = changes.union(deleted.select("doc_id", lit(None), lit(True)))
        changed_docs = materialize(
            changes.groupBy("doc_id").agg(
                collect_set(struct("tokenizer_version")).alias("versions"),
                bool_or("deleted").alias("deleted"),
            ),
            "touched",
        )
        # Entries are sorted by doc_id, so the range filter prunes unrelated files and pages.
        existing_entries = self._entries.rows().filter(
            _build_id_range_filter(changed_docs)
        )
        retracted = existing_entries.join(
            broadcast_if_small(changed_docs), "doc_id"
        ).filter(
            col("deleted") | array_contains("versions", struct("tokenizer_version"))
        )
        return inserts.union(
            retracted.select(
                "doc_id", *GROUP_KEYS, *(-col(measure) for measure in MEASURES)
            )
        )


class _AdditiveTable(BatchTable):
    """A table of signed measures. Compaction sums them by key and drops rows that net to zero."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
        super().__init__(spark, folder)
        self._keys = list(keys)

    def add(self, batch_id: int, rows: DataFrame) -> None:
        self.append(batch_id, self._sorted_sums(rows))

    def _combine(self, rows: DataFrame) -> DataFrame:
        return self._sorted_sums(rows).withColumn(
            "batch", lit(self.last_batch()).cast("bigint")
        )

    def _sorted_sums(self, rows: DataFrame) -> DataFrame:
        return _compute_net_totals(rows, self._keys).orderBy(*self._keys)


def _build_id_range_filter(docs: DataFrame) -> Column:
    """Build a predicate that covers every non-null ``doc_id`` in ``docs`` with a small number of ranges.

    Ids are bucketed by their leading bits, as finely as the range limit allows. This keeps consecutive new
    ids separate from scattered old ones, where a single range would span the entire history.
    """
    ids = docs.select("doc_id").dropna()
    shifts = range(0, 64, 4)
    bucket_counts = ids.agg(
        *(approx_count_distinct(shiftright("doc_id", shift), 0.15) for shift in shifts)
    ).first()
    min_shift = next(
        shift for shift, count in zip(shifts, bucket_counts) if count <= _MAX_ID_RANGES
    )
    ranges = (
        ids.groupBy(shiftright("doc_id", min_shift))
        .agg(F.min("doc_id"), F.max("doc_id"))
        .collect()
    )
    return expr(
        " OR ".join(
            f"doc_id BETWEEN {low}L AND {high}L" for _, low, high in sorted(ranges)
        )
        or "false"
    )


def _compute_net_totals(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = entries.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES)
    )
    return sums.filter(" OR ".join(f"{measure} != 0" for measure in MEASURES))
