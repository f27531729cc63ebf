"""Exact Jaccard similarity self-join of documents, and the resulting near-duplicate groups.

Documents with identical shingle sets are deduplicated first. The distinct sets that may have a
match are partitioned into *blocks* of bounded size, with similar sets colocated. Each set is then
routed as a query to the blocks in which some set shares one of its prefix tokens, and a
T-occurrence search of the block's inverted index finds the sets with the required overlap.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.divide_skip import InvertedIndex, JaccardSearch
from tillwise.llm.shingle_census import SimilarityRule, profile_documents
from tillwise.llm.tasks import deduplicate_by_key, sanitized_text, store
from tillwise.operators.components import connected_components
from tillwise.operators.joins import skew_safe_lookup

_LINK_SCHEMA = pa.schema(
    dict.fromkeys(("set_id", "other_id", "gathering", "other_gathering"), pa.int64())
    | {"jaccard": pa.float64()}
)


def near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, labelling each component by its smallest id.

    A large group has far more links than are needed to connect it, so they are not enumerated.
    Each set first searches for one link in each of its two likeliest blocks, which merges most of
    a group into one connected component (the ``gathering`` column). Only sets outside the largest
    component of one of their posting lists then search all of that list's blocks, for one link to
    each component.

    Null and empty texts have no shingles and remain singletons. Rows with a null ``doc_id`` are
    dropped. Rows that share a ``doc_id`` are deduplicated, keeping the greatest text.
    """
    profiles = profile_documents(_deduplicate_by_doc_id(docs), rule)
    sets = _distinct_sets(profiles, rule)
    sets = _merge_components(
        sets,
        _search_blocks(
            sets, _route_to_likeliest_blocks(sets, rule), rule, first_only=True
        ),
    )
    sets = _merge_components(
        sets, _search_blocks(sets, _route_to_other_components(sets, rule), rule)
    )
    components = sets.select("digest", col("gathering").alias("component_id"))
    return _assign_set_ids(profiles, components, "component_id")


def similar_pairs(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The pairs are ``set_id, other_id, jaccard``, with the smaller id first. The mapping is
    ``doc_id, n_shingles, set_id``, where a set's id is its smallest ``doc_id``. Nulls, empty texts
    and duplicate ids are handled as in :func:`near_duplicate_groups`, which is the better choice
    when groups are large.
    """
    profiles = profile_documents(_deduplicate_by_doc_id(docs), rule)
    sets = _distinct_sets(profiles, rule)
    id_cols = ("set_id", "other_id")
    links = _search_blocks(sets, _route_to_other_components(sets, rule), rule)
    links = links.select(least(*id_cols), greatest(*id_cols), "jaccard").toDF(
        *id_cols, "jaccard"
    )
    return links.distinct(), _assign_set_ids(
        profiles, sets.select("digest", "set_id"), "set_id"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the :func:`near_duplicate_groups`."""
    docs = _deduplicate_by_doc_id(docs)
    duplicates = near_duplicate_groups(docs, rule).where(
        col("doc_id") != col("component_id")
    )
    return docs.join(
        store(duplicates.select("doc_id"), "copies"), "doc_id", "anti"
    ).select(docs["*"])


def _deduplicate_by_doc_id(rows: DataFrame) -> DataFrame:
    return deduplicate_by_key(rows, "doc_id", sanitized_text())


def _distinct_sets(profiles: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return one profile per distinct candidate set, each initially in its own component.

    Sets with the same MinHash share a ``block``. If they span several, ``home`` is the first.
    """
    candidates = profiles.where(col("digest").isNotNull())
    profile_cols = ("n_shingles", "n_unique", "min_hash", "prefix", "text")
    sets = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"),
        *(first(name).alias(name) for name in profile_cols),
    )
    total_shingles = candidates.agg(F.sum("n_shingles")).first()[0] or 1
    num_blocks = -(-total_shingles // rule.block_shingles)
    base_block = pmod(xxhash64("min_hash"), num_blocks)
    assignments = {
        "home": base_block,
        "block": (base_block + col("part")) % num_blocks,
        "gathering": col("set_id"),
    }
    sets = _with_partition_id(sets, _parts(sets, "min_hash", rule), "min_hash")
    return store(sets.withColumns(assignments).drop("min_hash", "part"), "shingle-sets")


def _merge_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by ``links``, keeping the smallest component id."""
    merged = connected_components(links.select("gathering", "other_gathering"))
    sets = skew_safe_lookup(
        sets, store(merged.toDF("gathering", "merged"), "gatherings"), ["gathering"]
    )
    return sets.withColumn("gathering", coalesce("merged", "gathering")).drop("merged")


def _parts(sets: DataFrame, key: str, rule: SimilarityRule) -> DataFrame:
    """Count the block-sized partitions (``parts``) needed for each value of ``key``."""
    return sets.groupBy(key).agg(
        ceil(F.sum("n_shingles") / rule.block_shingles).alias("parts")
    )


def _with_partition_id(sets: DataFrame, parts: DataFrame, key: str) -> DataFrame:
    partition_id = pmod(xxhash64("set_id", key), "parts")
    return (
        skew_safe_lookup(sets, parts, [key])
        .withColumn("part", partition_id)
        .drop("parts")
    )


def _postings(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Explode each set's prefix into one row per ``token``.

    If that token is the first one shared with another set, only it and the shingles after it can
    overlap. ``reach`` is the largest set size for which that overlap still meets the threshold.
    """
    numerator, denominator = rule.ratio.as_integer_ratio()
    max_size_expr = f"(n_shingles - n_unique - place) * {numerator + denominator} DIV {numerator} - n_shingles"
    columns = ("set_id", "gathering", "home", "block", "n_shingles", "n_unique")
    postings = sets.select(*columns, posexplode("prefix").alias("place", "token"))
    return postings.withColumn("reach", expr(max_size_expr))


def _route_to_likeliest_blocks(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Route each set to its ``home`` block and to the block of its best candidate.

    The best candidate is the set on its posting lists with the fewest unique shingles.
    """
    postings = _postings(sets, rule)
    best_by_token = (
        postings.groupBy("token")
        .agg(
            F.min(struct("n_unique", "set_id", "block")).alias("best"),
            count("*").alias("n"),
        )
        .where(col("n") > 1)
    )
    return (
        skew_safe_lookup(postings, best_by_token, ["token"], "inner")
        .groupBy("set_id", "n_shingles", "home")
        .agg(array_distinct(array("home", F.min("best").block)).alias("blocks"))
        .select("set_id", "n_shingles", explode("blocks").alias("block"))
    )


def _route_to_other_components(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Route sets outside a posting list's largest component to its size-compatible blocks.

    If two similar sets are in different components, at least one is outside the largest, so no
    link is missed.
    """
    postings = store(
        _postings(sets, rule).drop("home", "n_unique", "place"), "prefix-postings"
    )
    largest_components = (
        postings.groupBy("token", "gathering")
        .count()
        .groupBy("token")
        .agg(
            F.max(struct("count", "gathering")).alias("largest"), count("*").alias("n")
        )
        .where(col("n") > 1)
        .select("token", col("largest.gathering").alias("majority"))
    )
    mixed_postings = store(
        skew_safe_lookup(postings, largest_components, ["token"], "inner"),
        "mixed-postings",
    )
    block_bounds = mixed_postings.groupBy("token", "block").agg(
        F.min("n_shingles").alias("smallest"), F.max("reach").alias("farthest")
    )
    minority_postings = mixed_postings.where(col("gathering") != col("majority")).drop(
        "block"
    )
    return (
        minority_postings.join(block_bounds, "token")
        .where(
            (col("smallest") <= col("reach")) & (col("n_shingles") <= col("farthest"))
        )
        .select("set_id", "n_shingles", "block")
        .distinct()
    )


def _search_blocks(
    sets: DataFrame, routes: DataFrame, rule: SimilarityRule, first_only: bool = False
) -> DataFrame:
    """Run the queries routed to each block, replicating hot blocks to spread the load."""
    routes = store(routes, "routes")
    partition_counts = _parts(routes, "block", rule)
    texts = sets.select("set_id", "gathering", "text")
    queries = _with_partition_id(routes, partition_counts, "block").join(
        texts, "set_id"
    )
    indexed = sets.join(partition_counts, "block").withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    columns = ["block", "part", *texts.columns]
    sort_cols = (
        ["n_unique", "set_id"] if first_only else ["gathering", "n_unique", "set_id"]
    )

    def search_block(queries: pa.Table, indexed: pa.Table) -> pa.Table:
        indexed = indexed.sort_by([(name, "ascending") for name in sort_cols])
        links = list(_find_block_links(queries, indexed, rule, first_only))
        return pa.Table.from_pylist(links, _LINK_SCHEMA)

    # Both sides derive from ``sets``; re-alias the columns to avoid ambiguous references.
    left = queries.select(columns).toDF(*columns).groupBy("block", "part")
    right = (
        indexed.select(*columns, "n_unique")
        .toDF(*columns, "n_unique")
        .groupBy("block", "part")
    )
    return store(
        left.cogroup(right).applyInArrow(search_block, from_arrow_schema(_LINK_SCHEMA)),
        "links",
    )


def _find_block_links(
    queries: pa.Table, indexed: pa.Table, rule: SimilarityRule, first_only: bool
) -> Iterator[dict]:
    """Yield each query's first link to every other component, or at most one if ``first_only``."""
    index = InvertedIndex(*rule.sets(indexed["text"]))
    set_ids = indexed["set_id"].to_pylist()
    components = indexed["gathering"].to_pylist()
    component_ends = {
        component: position + 1 for position, component in enumerate(components)
    }
    shingles, bounds = rule.sets(queries["text"])
    rows = zip(
        queries["set_id"].to_pylist(),
        queries["gathering"].to_pylist(),
        bounds,
        bounds[1:],
    )
    for set_id, query_component, start, end in rows:
        search = JaccardSearch(index, shingles[start:end], rule.ratio)
        cursor = 0
        while match := search.next_match(cursor):
            position, overlap = match
            cursor = component_ends[components[position]]
            if components[position] != query_component:
                jaccard = overlap / (end - start + index.sizes[position] - overlap)
                link = (
                    set_id,
                    set_ids[position],
                    query_component,
                    components[position],
                    jaccard,
                )
                yield dict(zip(_LINK_SCHEMA.names, link))
                if first_only:
                    break


def _assign_set_ids(
    profiles: DataFrame, ids_by_digest: DataFrame, name: str
) -> DataFrame:
    """Look up each document's ``name`` column by digest, using ``doc_id`` if the digest is null."""
    documents = profiles.select("doc_id", "n_shingles", "digest")
    singletons = documents.where(col("digest").isNull()).withColumn(name, col("doc_id"))
    candidates = skew_safe_lookup(
        documents.where(col("digest").isNotNull()), ids_by_digest, ["digest"]
    )
    return singletons.unionByName(candidates).drop("digest")
