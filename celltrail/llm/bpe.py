"""Byte-pair encoding and decoding of texts of any length, using a binary merge tree.

A long text is split recursively at its midpoint, regardless of token boundaries, into short leaves that are encoded
independently. Sibling nodes are then merged level by level: only a window around their boundary is re-encoded, and it
grows until its tokens exactly match those on both sides. A short text is a tree with a single leaf.

The unit of parallelism is a *branch*: a subtree with about as much text as a Python worker processes at once. Siblings
within a branch are merged without a shuffle, so a single-branch tree is encoded entirely in the task that read it.
"""

from functools import partial, reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    substr,
    when,
)

from celltrail.llm.columns import (
    SLICE_BYTES,
    unique_column_name,
    quoted_col,
    columns_except,
    sliced_udf_with_setup,
    clean_text,
)
from celltrail.llm.kernels.tokens import Decoder, Encoder, RoundTrip
from celltrail.llm.tables import checkpoint_table
from celltrail.sources.scratch import release

IDS = "array<int>"


class BytePairCodec:
    """Encodes and decodes as the ``tokenizers`` library does with a tokenizer file, without truncation or padding.

    The file is read only on the driver. ``leaf_chars`` and ``branch_chars`` control how the work is split and never
    change the tokens. A branch contains at least one leaf.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str | Path,
        leaf_chars: int = 30_000,
        branch_chars: int = SLICE_BYTES,
    ) -> None:
        if leaf_chars < 1:
            raise ValueError("leaf_chars must be positive")
        tokenizer_bc = spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self.leaf_chars = leaf_chars
        self.branch_chars = max(branch_chars, leaf_chars)
        self._encode = sliced_udf_with_setup(
            lambda: partial(
                Encoder(tokenizer_bc.value).encode_trees, leaf_chars=leaf_chars
            ),
            IDS,
        )
        self._round_trip = sliced_udf_with_setup(
            lambda: RoundTrip(tokenizer_bc.value, leaf_chars).apply,
            f"ids {IDS}, decoded string",
        )
        self._join = sliced_udf_with_setup(
            lambda: Encoder(tokenizer_bc.value).join, IDS
        )
        self._decode = sliced_udf_with_setup(
            lambda: Decoder(tokenizer_bc.value).decode, "string"
        )

    def encode(
        self, docs: DataFrame, text_col: str = "text", and_decode: bool = False
    ) -> DataFrame:
        """Add an ``ids`` column with the token ids of each full text, without adding special tokens.

        Only texts longer than a branch are shuffled, and these are deduplicated so that each is encoded once.
        ``and_decode`` also adds a ``decoded`` column in the same Python worker, where :meth:`decode` would need another.
        Null text is treated as empty and has no tokens. Duplicate rows are preserved. Existing columns with the output
        names are replaced, other columns are unchanged, and an empty input gives an empty result.
        """
        text = clean_text(text_col)
        encoded_col = (
            inline(array(self._round_trip(text)))
            if and_decode
            else self._encode(text).alias("ids")
        )
        other_cols = columns_except(docs, ["ids", "decoded"] if and_decode else ["ids"])
        is_long = (
            coalesce(octet_length(quoted_col(text_col)), lit(0)) > self.branch_chars
        )
        short_df = docs.filter(~is_long).select(*other_cols, encoded_col)
        text_hash = sha2(text, 256)
        root_col = unique_column_name(docs, "root")
        roots = self._encode_trees(
            docs.filter(is_long)
            .select(text_hash.alias("tree"), text.alias("text"))
            .distinct()
        )
        long_df = docs.filter(is_long).join(
            roots.select(struct("*").alias(root_col)),
            text_hash == col(root_col)["tree"],
            "left",
        )
        ids = col(root_col)["ids"]
        return short_df.union(
            long_df.select(*other_cols, ids, self._decode(ids))
            if and_decode
            else long_df.select(*other_cols, ids)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Null is treated as empty, and unknown ids are skipped."""
        return self._decode(ids)

    def _halved(self, nodes: DataFrame) -> DataFrame:
        """Split each node longer than a branch into two halves. The children of node ``n`` are 2n and 2n + 1."""
        midpoint = (length("text") / 2).cast("int")
        node = col("node")
        children = array(
            struct((2 * node).alias("node"), F.left("text", midpoint).alias("text")),
            struct(
                (2 * node + 1).alias("node"), substr("text", midpoint + 1).alias("text")
            ),
        )
        unsplit = array(struct("node", "text"))
        return nodes.select(
            "tree",
            inline(
                when(length("text") > self.branch_chars, children).otherwise(unsplit)
            ),
        )

    def _parents(self, siblings: DataFrame) -> DataFrame:
        pairs = siblings.groupBy("tree", shiftright("node", 1).alias("parent")).agg(
            sort_array(collect_list(struct("node", "text", "ids"))).alias("pair")
        )
        left, right = col("pair")[0], col("pair")[1]
        fields = {
            "left": left["text"],
            "left_ids": left["ids"],
            "right": right["text"],
            "right_ids": right["ids"],
        }
        ids = self._join(struct(*(value.alias(name) for name, value in fields.items())))
        text = when(col("parent") > 1, concat(left["text"], right["text"]))
        return pairs.select(
            "tree", col("parent").alias("node"), text.alias("text"), ids.alias("ids")
        )

    def _encode_trees(self, texts: DataFrame) -> DataFrame:
        """Encode deduplicated ``tree, text`` rows and return ``tree, ids``."""
        texts = checkpoint_table(texts)
        max_length = texts.agg(F.max(length("text"))).first()[0] or 1
        height = ((max_length - 1) // self.branch_chars).bit_length()
        branches = texts.withColumn("node", lit(1).cast("long"))
        for _ in range(height):
            branches = self._halved(branches)
        repartitioned = branches.repartition("tree", "node")
        levels = [
            checkpoint_table(repartitioned.withColumn("ids", self._encode("text")))
        ]
        release(texts)
        for depth in range(height, 0, -1):
            nodes = reduce(DataFrame.unionByName, levels)
            levels.append(
                checkpoint_table(
                    self._parents(
                        nodes.filter(col("node").between(1 << depth, (2 << depth) - 1))
                    )
                )
            )
            release(*levels[1:-1])
            del levels[1:-1]
        return (
            reduce(DataFrame.unionByName, levels)
            .filter("node = 1")
            .select("tree", "ids")
        )
