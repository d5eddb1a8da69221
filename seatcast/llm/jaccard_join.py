"""Find and cluster near-duplicate documents by the Jaccard similarity of their word n-grams.

1. Exact duplicates are reduced to one text with a count and a MinHash signature.
2. Texts with a matching signature band share an LSH bucket. Large buckets are split into blocks,
   and each pair of blocks forms a tile of bounded size that any task can process.
3. Each tile prunes its pairs using only signatures. Only texts in a candidate pair are fetched.
4. Each candidate pair is verified exactly, in its first matching band. Tiles emit a link count and
   one connecting edge per text instead of the pairs, and the edges are merged into components.

Exact link counting is quadratic in the size of a group of distinct near-duplicates. That work is
distributed across the group's tiles.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.components import connected_components
from seatcast.llm.jaccard_tiles import TILE_KEYS, promising_members, verified_links
from seatcast.llm.minhash import BYTES_PER_BAND, MinHasher
from seatcast.llm.shards import (
    checkpoint_and_release,
    get_shuffle_partitions,
    unique_column_name,
)
from seatcast.llm.words import text_udf, text_or_empty
from seatcast.operators.frames import require_columns, with_pushdown_barrier
from seatcast.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
TEXTS_PER_BLOCK = 512
TEXT_BYTES_PER_BLOCK = 2 << 20


def jaccard_classes(documents: DataFrame, **options: float) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` per input row.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. Each class is a connected component, identified by its smallest id. There are no
    false positives; a true link is missed with a probability of about ``tolerance``.

    A text shorter than ``width`` words is a single shingle, so it only links to texts with the same
    words. Null or wordless texts have no links. Repeated rows count as exact duplicates. Ids are
    only used to label classes, so they may be duplicated or null. Other columns are ignored.
    """
    classes = _cluster_texts(documents, **options)
    hashed_docs = documents.select("doc_id", _text_digest().alias("digest"))
    return hashed_docs.join(broadcast_if_small(classes), "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_classes`` class, with all its columns."""
    digest_col = unique_column_name(documents, "digest")
    class_col = unique_column_name(documents, "leads")
    classes = _cluster_texts(documents, **options).select(
        F.col("digest").alias(digest_col),
        F.struct("is_first", "class_id").alias(class_col),
    )
    joined = documents.withColumn(digest_col, _text_digest()).join(
        broadcast_if_small(classes), digest_col, "left"
    )
    class_info = F.col(class_col)
    representatives = joined.filter(
        class_info.is_first & class_info.class_id.eqNullSafe(F.col("doc_id"))
    )
    deduplicated = joined.filter(class_info.isNull()).union(
        representatives.dropDuplicates([digest_col])
    )
    return deduplicated.drop(digest_col, class_col)


def _text_digest() -> Column:
    """Return the SHA-256 hash of the text, truncated to 128 bits."""
    return F.unhex(F.left(F.sha2(text_or_empty(), 256), F.lit(32)))


def _cluster_texts(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return ``class_id``, ``n_links`` and ``is_first`` for each distinct text that has a link."""
    require_columns(documents, ["doc_id", "text"], "documents")
    hasher = MinHasher(width, threshold, tolerance)
    hashed_docs = documents.select(
        "doc_id", _text_digest().alias("digest"), text_or_empty().alias("text")
    )
    texts = checkpoint_and_release(_distinct_texts(hashed_docs, hasher))

    members = _assign_tiles(texts, hasher, texts_per_block)
    prune = partial(promising_members, hasher=hasher)
    candidates = _with_texts(
        checkpoint_and_release(
            _group_by_tile(members).mapInArrow(prune, members.schema)
        ),
        texts,
        hashed_docs,
    )
    verify = partial(verified_links, hasher=hasher)
    links = checkpoint_and_release(
        _group_by_tile(candidates).mapInArrow(
            verify, "node long, root long, links long"
        )
    )
    return checkpoint_and_release(_assign_class_ids(texts, links))


def _distinct_texts(hashed_docs: DataFrame, hasher: MinHasher) -> DataFrame:
    """Assign node ids to distinct texts that contain words. Ids are stable only once checkpointed."""
    with_signatures = with_pushdown_barrier(
        hashed_docs, "signature", text_udf(hasher.sign, "binary")("text")
    )
    grouped = with_signatures.filter(F.col("signature").isNotNull()).groupBy(
        "digest", "signature", F.octet_length("text").alias("bytes")
    )
    text_counts = grouped.agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return text_counts.withColumn("node", F.monotonically_increasing_id())


def _assign_tiles(
    texts: DataFrame, hasher: MinHasher, texts_per_block: int
) -> DataFrame:
    """Assign each text in a shared bucket to every tile that includes its block."""
    band_values = F.substr(
        "signature", F.col("band") * BYTES_PER_BAND + 1, F.lit(BYTES_PER_BAND)
    )
    text_bands = texts.withColumn("band", F.explode(F.lit(list(range(hasher.bands)))))
    entries = text_bands.select(
        "band", F.xxhash64(band_values).alias("bucket"), "node", "bytes"
    )
    n_blocks = F.greatest(
        F.count("*") / texts_per_block, F.sum("bytes") / TEXT_BYTES_PER_BLOCK
    )
    buckets = entries.groupBy("band", "bucket").agg(
        F.count("*").alias("size"), F.ceil(n_blocks).cast("int").alias("blocks")
    )
    shared_buckets = checkpoint_and_release(buckets.filter("size > 1").drop("size"))
    bucket_members = entries.drop("bytes").join(
        broadcast_if_small(shared_buckets), ["band", "bucket"]
    )

    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    tile_members = bucket_members.join(texts, "node").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return tile_members.select(
        "band",
        "bucket",
        F.least(block, "other").alias("low"),
        F.greatest(block, "other").alias("high"),
        F.struct(block.alias("block"), "node", "copies", "bytes", "signature").alias(
            "member"
        ),
    )


def _group_by_tile(members: DataFrame) -> DataFrame:
    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions.
    repartitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), *TILE_KEYS
    )
    return repartitioned.groupBy(*TILE_KEYS).agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )


def _with_texts(
    members: DataFrame, texts: DataFrame, hashed_docs: DataFrame
) -> DataFrame:
    members = members.withColumn("node", F.col("member.node"))
    member_digests = checkpoint_and_release(
        texts.join(members.select("node").distinct(), "node").select("node", "digest")
    )
    member_texts = (
        hashed_docs.join(broadcast_if_small(member_digests), "digest")
        .select("node", "text")
        .distinct()
    )
    member = F.col("member").withField("text", F.col("text"))
    return members.join(member_texts, "node").select(*TILE_KEYS, member.alias("member"))


def _assign_class_ids(texts: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links.select("node", "root"))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    linked_texts = checkpoint_and_release(
        texts.join(link_counts, "node", "left")
        .filter(n_links > 0)
        .join(roots, "node", "left")
        .select(
            "digest", "first_id", n_links.alias("n_links"), F.coalesce("root", "node")
        )
        .toDF("digest", "first_id", "n_links", "root")
    )
    min_id_member = F.min(F.struct(F.isnull("first_id"), "first_id", "digest"))
    representatives = checkpoint_and_release(
        linked_texts.groupBy("root").agg(min_id_member.alias("leader"))
    )
    return linked_texts.join(broadcast_if_small(representatives), "root").select(
        "digest",
        F.col("leader.first_id").alias("class_id"),
        "n_links",
        (F.col("leader.digest") == F.col("digest")).alias("is_first"),
    )
