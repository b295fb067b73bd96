"""Near-duplicate detection using a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node selects one or two MinHash tokens and routes its documents to child nodes by their values
for those tokens. Similar documents tend to share nodes, while dissimilar ones quickly separate. Small
nodes get an all-pairs comparison, first by sketch and then on the full shingle sets, and independent
trees recover the pairs that a single tree misses. Nodes are pruned using document keys alone, so
sketches are never shuffled to single-document nodes or duplicate leaves.

A large group of near duplicates would never split into small nodes. It is partitioned into random blocks,
which links most of it at linear cost. The nodes it dominates, one or more per tree, are then pooled.
Once only a few of their members lie outside its component, only those are compared with the whole pool,
block by block. No step enumerates all pairs within a group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from claimsieve.llm.components import connected_components
from claimsieve.llm.minwise import (
    CLUSTER_SCHEMA,
    LINK_SCHEMA,
    SKETCH_SCHEMA,
    TOKENS,
    Similarity,
)
from claimsieve.llm.staging import (
    Corpus,
    broadcast_if_small,
    random_bucket,
    store,
    materialize_result,
    union_all,
)
from claimsieve.sources.storage import create_local_df

# Each task compares two parts of a cluster at a time. A part holds about PART_SHINGLES shingles. Every
# document counts as at least MIN_DOCUMENT_WEIGHT shingles, which limits the number of documents per part.
PART_SHINGLES = 500_000
MIN_DOCUMENT_WEIGHT = 512

_MEMBER_COLUMNS = ("key", "n_shingles", "component", "sketch")


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every input row.

    Each document is represented by its set of word shingles after ASCII lowercasing; a text shorter than
    the shingle size forms one shingle. Documents are linked if their exact Jaccard similarity meets the
    threshold. ``component_id`` is the smallest id in the connected component, and that document is kept.
    Null and blank texts have an empty set and no links. Rows with null or duplicate ids are treated as
    separate documents; null ids sort last, and exactly one row per group is kept. Other columns are
    ignored, and empty input produces empty output.
    """
    corpus = Corpus.of(docs)
    return materialize_result(
        docs.sparkSession,
        lambda: _find_duplicate_groups(corpus, similarity).drop("key"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the input rows that ``near_duplicate_groups`` marks as kept, unchanged."""
    corpus = Corpus.of(docs)
    return corpus.without(
        materialize_result(
            docs.sparkSession,
            lambda: _find_duplicate_groups(corpus, similarity).filter("NOT kept"),
        )
    )


def _find_duplicate_groups(corpus: Corpus, similarity: Similarity) -> DataFrame:
    texts = corpus.select("text")
    sketches = store(texts.mapInArrow(similarity.sketch, SKETCH_SCHEMA))
    # Deduplicate identical shingle sets so that only the smallest key of each enters the similarity join.
    non_empty = sketches.filter("n_shingles > 0")
    representatives = non_empty.groupBy("set_digest").agg(
        F.min("key").alias("first"), count("*").alias("copies")
    )
    representatives = broadcast_if_small(store(representatives.filter("copies > 1")))
    duplicates = store(
        non_empty.join(representatives, "set_digest")
        .filter("key != first")
        .select("key", "first")
    )
    components = _chosen_path_join(
        non_empty.join(broadcast_if_small(duplicates), "key", "anti"), texts, similarity
    )

    duplicate_components = duplicates.join(
        broadcast_if_small(components).withColumnRenamed("key", "first"),
        "first",
        "left",
    )
    all_components = components.unionByName(
        duplicate_components.selectExpr(
            "key", "coalesce(component, first) AS component"
        )
    )
    grouped = store(
        corpus.select("doc_id")
        .join(sketches.select("key", "n_shingles"), "key")
        .join(all_components, "key", "left")
        .withColumn("component", coalesce("component", "key"))
    )
    first_row = expr("min(struct(doc_id IS NULL AS unnamed, doc_id, key)) AS leader")
    canonical_docs = store(
        grouped.groupBy("component")
        .agg(first_row, count("*").alias("rows"))
        .filter("rows > 1")
    )
    return grouped.join(
        broadcast_if_small(canonical_docs), "component", "left"
    ).selectExpr(
        "key",
        "doc_id",
        "n_shingles",
        "nvl(leader.doc_id, doc_id) AS component_id",
        "key = nvl(leader.key, key) AS kept",
    )


def _chosen_path_join(
    sketches: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``component`` of each ``key`` that is connected to a smaller key."""
    leaf_size = similarity.leaf_size
    components = create_local_df(texts.sparkSession, [], "key bigint, component bigint")
    assignments, documents = _build_first_level(sketches)
    leaves = []
    for depth, next_depth in zip(
        similarity.depths, [*similarity.depths[1:], None], strict=True
    ):
        shared_nodes = store(
            assignments.groupBy("node").agg(count("*").alias("size")).filter("size > 1")
        )
        oversized_nodes = store(shared_nodes.filter(col("size") > leaf_size))
        is_last_level = next_depth is None or oversized_nodes.isEmpty()
        oversized_nodes = broadcast_if_small(oversized_nodes)
        leaf_assignments = _deduplicate_leaves(
            assignments, shared_nodes.filter(col("size") <= leaf_size)
        )
        members = _with_sketches(
            leaf_assignments.unionByName(
                assignments.join(oversized_nodes, "node", "semi")
            ),
            documents,
        )
        oversized_members = members.join(oversized_nodes, "node")
        leaves.append(
            members.join(oversized_nodes, "node", "anti").withColumn(
                "block", lit(0).cast("long")
            )
        )
        if is_last_level:
            remaining_clusters = oversized_members.selectExpr(
                "node AS cluster", "-1L AS block", "key", "n_shingles"
            )
            return _merge(
                components,
                _clusters(leaves, similarity).unionByName(remaining_clusters),
                texts,
                similarity,
            )

        clusters = _clusters(
            [*leaves, _assign_random_blocks(oversized_members, leaf_size, depth)],
            similarity,
        )
        components = _merge(components, clusters, texts, similarity)
        oversized_members = _with_largest_component(oversized_members, components)
        # Within this limit, finishing a pool costs at most one all-pairs leaf comparison per block of its nodes.
        has_few_outsiders = col("outsiders") <= leaf_size * col("pooled_nodes")
        leaves = [
            _build_cross_component_blocks(
                oversized_members.filter(has_few_outsiders), leaf_size
            )
        ]
        unresolved_members = oversized_members.filter(~has_few_outsiders)
        assignments = store(
            _expand_nodes(unresolved_members, next_depth - depth, similarity).select(
                "node", "key"
            )
        )
        documents = unresolved_members.select(*_MEMBER_COLUMNS).dropDuplicates(["key"])


def _build_first_level(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``key``'s first-level node assignments, and the documents as singleton components."""
    assignments = sketches.select(explode("nodes").alias("node"), "key")
    return assignments, sketches.withColumn("component", col("key")).select(
        *_MEMBER_COLUMNS
    )


def _deduplicate_leaves(assignments: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the assignments to the given leaf ``nodes``, keeping one node per distinct set of documents.

    Near duplicates share a leaf in most trees, so most of their leaves are redundant.
    """
    leaf_assignments = store(
        assignments.join(broadcast_if_small(nodes.select("node")), "node")
    )
    leaves = (
        leaf_assignments.repartition("node")
        .groupBy("node")
        .agg(sort_array(collect_list("key")).alias("keys"))
    )
    return (
        leaves.groupBy("keys")
        .agg(F.min("node").alias("node"))
        .select("node", explode("keys").alias("key"))
    )


def _with_sketches(assignments: DataFrame, documents: DataFrame) -> DataFrame:
    """Join sketches to node assignments. Each document is joined and stored once, regardless of its node count."""
    nodes = (
        assignments.repartition("key")
        .groupBy("key")
        .agg(collect_list("node").alias("nodes"))
    )
    return store(documents.join(nodes, "key")).select(
        explode("nodes").alias("node"), *_MEMBER_COLUMNS
    )


def _expand_nodes(members: DataFrame, levels: int, similarity: Similarity) -> DataFrame:
    """Route members down the tree by ``levels``, using their values for the tokens each node's hash selects."""

    def hash_child_node(branch: int) -> Column:
        token = substring(
            "sketch", random_bucket(TOKENS, "node", lit(branch)).cast("int") + 1, lit(1)
        )
        return xxhash64("node", lit(branch), token)

    has_second_branch = (
        random_bucket(2**30, "node", lit(-1)) < similarity.second_branch * 2**30
    )
    children = when(
        has_second_branch, array(hash_child_node(0), hash_child_node(1))
    ).otherwise(array(hash_child_node(0)))
    for _ in range(levels):
        members = members.select(explode(children).alias("node"), *_MEMBER_COLUMNS)
    return members


def _assign_random_blocks(members: DataFrame, leaf_size: int, depth: int) -> DataFrame:
    """Assign each document to a random block in both its first and last oversized node, so that blocks overlap."""
    node_info = struct("node", "size")
    assignments = members.groupBy(*_MEMBER_COLUMNS).agg(
        array(F.min(node_info), F.max(node_info)).alias("places")
    )
    assignments = assignments.select(
        *_MEMBER_COLUMNS, posexplode("places").alias("turn", "place")
    )
    block = random_bucket(
        ceil(col("place.size") / leaf_size), "key", "turn", lit(depth)
    ) * 2 + col("turn")
    return assignments.select("place.node", block.alias("block"), *_MEMBER_COLUMNS)


def _with_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of nodes that still span multiple components, with ``component`` updated.

    A node's ``pool`` is its largest component. Each row also gets the pool's counts of nodes
    (``pooled_nodes``), distinct documents (``pooled``) and documents outside that component (``outsiders``).
    """
    joined = members.drop("component").join(
        broadcast_if_small(components), "key", "left"
    )
    members = store(joined.withColumn("component", coalesce("component", "key")))
    nodes = members.groupBy("node", "component").count().groupBy("node")
    nodes = nodes.agg(
        expr("max((count, component)).component AS pool"),
        count("*").alias("components"),
    )
    unresolved_nodes = store(nodes.filter("components > 1").select("node", "pool"))
    members = members.join(broadcast_if_small(unresolved_nodes), "node")
    pool_entries = (
        members.select("pool", "key", "component")
        .distinct()
        .unionByName(unresolved_nodes, allowMissingColumns=True)
    )
    pool_stats = pool_entries.groupBy("pool").agg(
        expr("count(node) AS pooled_nodes"),
        expr("count(key) AS pooled"),
        expr("count_if(component != pool) AS outsiders"),
    )
    return members.join(broadcast_if_small(store(pool_stats)), "pool")


def _build_cross_component_blocks(members: DataFrame, leaf_size: int) -> DataFrame:
    """Build leaves that pair each block of a pool's documents with each block of those outside its component."""
    row_blocks_sql = "sequence(row * columns, row * columns + columns - 1)"
    column_blocks_sql = (
        "IF(component = pool, array(), sequence(column, rows * columns - 1, columns))"
    )
    return (
        members.select("pool", "pooled", "outsiders", *_MEMBER_COLUMNS)
        .distinct()
        .selectExpr(
            "*",
            f"ceil(pooled / {leaf_size}) AS rows",
            f"ceil(outsiders / {leaf_size}) AS columns",
        )
        .withColumns(
            {
                "row": random_bucket(col("rows"), "key"),
                "column": random_bucket(col("columns"), "key", "pool"),
            }
        )
        .selectExpr(
            "xxhash64(pool) AS node",
            f"explode(array_union({row_blocks_sql}, {column_blocks_sql})) AS block",
            *_MEMBER_COLUMNS,
        )
    )


def _clusters(leaves: list[DataFrame], similarity: Similarity) -> DataFrame:
    """Group the documents in each leaf into candidate clusters by sketch similarity."""
    members = sort_array(collect_list(struct(*_MEMBER_COLUMNS))).alias("members")
    grouped = (
        union_all(leaves)
        .repartition("node", "block")
        .groupBy("node", "block")
        .agg(members)
    )
    return grouped.select("block", "members").mapInArrow(
        similarity.cluster_leaves, CLUSTER_SCHEMA
    )


def _merge(
    components: DataFrame, clusters: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify each cluster's candidate links against the full texts and merge them into the components."""
    tiles = broadcast_if_small(store(_assign_tiles(store(clusters.distinct()))))
    tile_columns = ["cluster", "block", "parts"]
    members = sort_array(collect_list(struct("key", "text"))).alias("members")
    grouped = (
        texts.join(tiles, "key")
        .repartition(*tile_columns)
        .groupBy(*tile_columns)
        .agg(members)
    )
    links = grouped.select("members").mapInArrow(similarity.link_tiles, LINK_SCHEMA)
    return connected_components(
        links.unionByName(components.withColumnRenamed("component", "other"))
    )


def _assign_tiles(clusters: DataFrame) -> DataFrame:
    """Assign members to tiles identified by ``parts``: one tile for a small cluster, else one per pair of parts."""
    weight = F.sum(greatest("n_shingles", lit(MIN_DOCUMENT_WEIGHT)))
    part_counts = clusters.groupBy("cluster", "block").agg(
        ceil(weight / PART_SHINGLES).alias("count")
    )
    return (
        clusters.join(part_counts, ["cluster", "block"])
        .withColumn("part", random_bucket(col("count"), "key", "cluster"))
        .withColumn("partner", explode(expr("sequence(0, count - 1)")))
        .filter("part != partner OR count = 1")
        .selectExpr(
            "cluster",
            "block",
            "least(part, partner) * count + greatest(part, partner) AS parts",
            "key",
        )
    )
