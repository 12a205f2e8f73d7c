"""Pattern matching over the typed relationships.

The disease questions follow fixed, short patterns, so each is a few equi-joins
written outward from the diseases asked about: restrict the diseases first,
de-duplicate before every fan-out, and attach names last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medgraph.functions.text import name_or_unknown, title_case
from medgraph.operators.graph import Graph
from medgraph.operators.masks import MASK_BITS, members, node_bits, united
from medgraph.session import materialize

DISEASE, COMPOUND, GENE, ANATOMY = "Disease", "Compound", "Gene", "Anatomy"
DRUG_TYPES = ("CtD", "CpD")
# An anatomy's regulation of a gene and the compound regulation that opposes it.
OPPOSING = {"AuG": "CdG", "AdG": "CuG"}
# How strongly a relationship counts less for the links that its ends have.
DAMPING = 0.4
COMPOUNDS_PER_BLOCK = 1000
# Shares of the compounds whose diseases are worked out apart from each other.
SHARES = 64


def diseases_matching(ids: DataFrame, graph: Graph, id_column: str = "disease_id") -> DataFrame:
    """Distinct ids that exactly equal a stored node of kind 'Disease'.

    No trimming or case folding: ' Disease::1' and 'disease::1' do not match.
    Returns one column, ``disease_id``.
    """
    diseases = graph.of_kind(DISEASE).select(F.col("id").alias("disease_id"))
    asked = ids.select(F.col(id_column).alias("disease_id")).distinct()
    return asked.join(diseases, "disease_id", "left_semi")


def requested_diseases(requests: DataFrame, graph: Graph, ask: str | None) -> DataFrame:
    """Stored diseases asked for by requests of one kind of ask (None: any)."""
    if ask is not None:
        requests = requests.where(F.col("ask") == ask)
    return diseases_matching(requests, graph)


def all_diseases(graph: Graph) -> DataFrame:
    return graph.of_kind(DISEASE).select(F.col("id").alias("disease_id"))


def _restrict(rels: DataFrame, column: str, diseases: DataFrame | None) -> DataFrame:
    if diseases is None:
        return rels
    return rels.join(diseases.withColumnRenamed("disease_id", column), column, "left_semi")


def named_neighbours(graph: Graph, diseases: DataFrame | None = None) -> DataFrame:
    """Distinct (disease_id, rel_type, name) of named neighbours: compounds
    that treat (CtD) or palliate (CpD) the disease, genes it is associated with
    (DaG) and anatomies it localizes to (DlA). Neighbours of another kind are
    ignored; null names are skipped. De-duplicating on this key spreads even a
    hub disease over many tasks."""
    incoming = _restrict(graph.rels(*DRUG_TYPES), "target", diseases).where(
        F.col("source_kind") == COMPOUND).select(
        F.col("target").alias("disease_id"), "rel_type", F.col("source").alias("nbr"))
    outgoing = _restrict(graph.rels("DaG", "DlA"), "source", diseases).where(
        ((F.col("rel_type") == "DaG") & (F.col("target_kind") == GENE))
        | ((F.col("rel_type") == "DlA") & (F.col("target_kind") == ANATOMY))).select(
        F.col("source").alias("disease_id"), "rel_type", F.col("target").alias("nbr"))
    names = graph.nodes.select(F.col("id").alias("nbr"), "name").where(F.col("name").isNotNull())
    return (incoming.unionByName(outgoing).join(names, "nbr")
            .select("disease_id", "rel_type", "name").distinct())


def profile_lists(graph: Graph, diseases: DataFrame | None = None) -> DataFrame:
    """Per disease with at least one named neighbour: the sorted distinct names
    of each neighbour type (ctd, cpd, genes, anatomies), gathered in one
    aggregation keyed by disease instead of four joins that multiply one
    another."""
    def names_of(rel_type: str) -> F.Column:
        return F.array_sort(F.collect_list(F.when(F.col("rel_type") == rel_type, F.col("name"))))

    return named_neighbours(graph, diseases).groupBy("disease_id").agg(
        names_of("CtD").alias("ctd"), names_of("CpD").alias("cpd"),
        names_of("DaG").alias("genes"), names_of("DlA").alias("anatomies"))


def report_lists(graph: Graph, diseases: DataFrame | None = None) -> DataFrame:
    """Per disease with named neighbours: arrays of title-cased drug, gene and
    anatomy names, each sorted. Names are title-cased row by row before they
    are gathered, so the work runs in generated code across all tasks rather
    than element by element after the aggregation."""
    titled = named_neighbours(graph, diseases).select(
        "disease_id", "rel_type", title_case("name").alias("title"))

    def titles_of(*rel_types: str) -> F.Column:
        return F.array_sort(F.collect_list(
            F.when(F.col("rel_type").isin(*rel_types), F.col("title"))))

    return titled.groupBy("disease_id").agg(
        titles_of(*DRUG_TYPES).alias("drugs"), titles_of("DaG").alias("genes"),
        titles_of("DlA").alias("anatomies"))


def reports(graph: Graph, diseases: DataFrame | None = None) -> DataFrame:
    """disease_id and the profile as text: title-cased name ('Unknown' when
    missing or empty) and comma-separated, sorted title-cased lists ('None'
    when empty)."""
    base = graph.of_kind(DISEASE).select(F.col("id").alias("disease_id"),
                                         F.col("name").alias("disease_name"))
    if diseases is not None:
        base = base.join(diseases, "disease_id", "left_semi")

    def text(col: str) -> F.Column:
        arr = F.col(col)
        return F.when(F.coalesce(F.size(arr), F.lit(0)) > 0,
                      F.array_join(arr, ", ")).otherwise(F.lit("None")).alias(col)

    return base.join(report_lists(graph, diseases), "disease_id", "left").select(
        "disease_id", name_or_unknown("disease_name").alias("disease_name"),
        text("drugs"), text("genes"), text("anatomies"))


def profiles(graph: Graph, diseases: DataFrame | None = None) -> DataFrame:
    """disease_id, disease_name, drugs, genes, anatomies for stored diseases.

    ``diseases`` (column disease_id) must hold stored Disease ids; None means
    every stored disease. drugs lists treating names then palliating names, so
    a compound that does both appears twice. Lists are empty, never null.
    """
    base = graph.of_kind(DISEASE).select(F.col("id").alias("disease_id"),
                                         F.col("name").alias("disease_name"))
    if diseases is not None:
        base = base.join(diseases, "disease_id", "left_semi")
    empty = F.array().cast("array<string>")
    lists = profile_lists(graph, diseases)
    return base.join(lists, "disease_id", "left").select(
        "disease_id", "disease_name",
        F.concat(F.coalesce("ctd", empty), F.coalesce("cpd", empty)).alias("drugs"),
        F.coalesce("genes", empty).alias("genes"),
        F.coalesce("anatomies", empty).alias("anatomies"))


def located(graph: Graph, diseases: DataFrame | None = None) -> DataFrame:
    """(disease_id, anatomy_id): disease DlA anatomy."""
    return _restrict(graph.rels("DlA"), "source", diseases).where(
        (F.col("source_kind") == DISEASE) & (F.col("target_kind") == ANATOMY)).select(
        F.col("source").alias("disease_id"), F.col("target").alias("anatomy_id"))


def regulated(graph: Graph) -> DataFrame:
    """(anatomy_id, anatomy_rel, gene_id, compound_rel): anatomy AuG|AdG gene, with the
    compound regulation that opposes it."""
    opposing = F.create_map(*[F.lit(x) for kv in OPPOSING.items() for x in kv])
    return graph.rels(*OPPOSING).where(
        (F.col("source_kind") == ANATOMY) & (F.col("target_kind") == GENE)).select(
        F.col("source").alias("anatomy_id"), F.col("rel_type").alias("anatomy_rel"),
        F.col("target").alias("gene_id"),
        opposing[F.col("rel_type")].alias("compound_rel"))


def anatomy_gene_steps(graph: Graph, diseases: DataFrame | None) -> DataFrame:
    """(disease_id, anatomy_id, anatomy_rel, gene_id, compound_rel) for the first
    two hops: disease DlA anatomy, anatomy AuG|AdG gene."""
    return located(graph, diseases).join(regulated(graph), "anatomy_id")


def compound_gene_steps(graph: Graph) -> DataFrame:
    """(compound_id, compound_rel, gene_id): compound CuG|CdG gene."""
    return graph.rels(*OPPOSING.values()).where(
        (F.col("source_kind") == COMPOUND) & (F.col("target_kind") == GENE)).select(
        F.col("source").alias("compound_id"), F.col("rel_type").alias("compound_rel"),
        F.col("target").alias("gene_id"))


def known_drugs(graph: Graph) -> DataFrame:
    """(disease_id, compound_id) linked by CtD or CpD."""
    return graph.rels(*DRUG_TYPES).select(F.col("target").alias("disease_id"),
                                          F.col("source").alias("compound_id")).distinct()


def opposite_paths(graph: Graph, diseases: DataFrame | None = None,
                   exclude_known: bool = True) -> DataFrame:
    """Every path disease DlA anatomy, anatomy AuG|AdG gene, compound CdG|CuG
    gene where the compound pushes the gene the opposite way, one row each:
    disease_id, anatomy_id, anatomy_rel, gene_id, compound_rel, compound_id.

    The join key includes the wanted compound direction, so opposition is an
    equi-join rather than a filter after a larger join.
    """
    paths = anatomy_gene_steps(graph, diseases).join(
        compound_gene_steps(graph), ["gene_id", "compound_rel"])
    if exclude_known:
        paths = paths.join(known_drugs(graph), ["disease_id", "compound_id"], "left_anti")
    return paths.select("disease_id", "anatomy_id", "anatomy_rel", "gene_id",
                        "compound_rel", "compound_id")


def meetings(places: DataFrame, opposed: DataFrame, known: DataFrame, column: str = "compound_id") -> DataFrame:
    """Every disease and compound that meet at an anatomy, once for each, and every known drug
    of the diseases in ``places``: share, drug (whether it is one), disease_id and ``column``.

    ``places`` (disease_id, anatomy_id) and ``opposed`` (anatomy_id, ``column``) may have further
    columns, which are kept and null for drugs. ``known`` has disease_id and ``column``. That
    may name single compounds or words of them.

    Nearly every disease and compound can be a pair. Compounds are therefore dealt into shares,
    and each share gets a copy of all places. What has a share in common stays together, so
    pairs can be added up by share, disease and ``column`` without being shuffled.
    """
    here, there = F.lit(False).alias("drug"), F.lit(True).alias("drug")
    diseases = places.select("disease_id").distinct()
    near = places.withColumnRenamed("anatomy_id", "place").select(here, "*").unionByName(
        diseases.select(there, F.col("disease_id").alias("place"), "disease_id"), allowMissingColumns=True)
    far = opposed.withColumnRenamed("anatomy_id", "place").select(here, "*").unionByName(
        known.withColumnRenamed("disease_id", "place").select(there, "*"), allowMissingColumns=True)
    ends = {name: [c for c in rows.columns if c not in ("drug", "place")] for name, rows in (("near", near), ("far", far))}
    near = near.select("drug", "place", F.struct(*ends["near"]).alias("near"),
                       F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    far = far.select("drug", "place", F.struct(*ends["far"]).alias("far"),
                     F.pmod(F.xxhash64(column), F.lit(SHARES)).cast("int").alias("share"))
    return (near.unionByName(far, allowMissingColumns=True).repartition("share").groupBy("share", "drug", "place")
            .agg(F.collect_list("near").alias("nears"), F.collect_list("far").alias("fars"))
            .select("share", "drug", "fars", F.explode("nears").alias("near"))
            .select("share", "drug", "near", F.explode("fars").alias("far"))
            .select("share", "drug", "near.*", "far.*"))


def _candidate_sets(graph: Graph, bits: DataFrame, diseases: DataFrame | None) -> DataFrame:
    """(disease_id, word, mask): each disease's treatment candidates as words of ``bits``
    (compound_id, word, mask).

    The compounds that oppose an anatomy don't depend on the disease. They are gathered
    once per anatomy and then passed on to its diseases, 64 in a row, so neither paths
    nor pairs are listed. Each share of the words meets all diseases in one place.
    """
    acting = united(compound_gene_steps(graph).join(bits, "compound_id"), "gene_id", "compound_rel")
    opposed = united(regulated(graph).join(acting, ["gene_id", "compound_rel"]), "anatomy_id")
    known = united(known_drugs(graph).join(bits, "compound_id"), "disease_id")
    rest = F.col("reached").bitwiseAND(F.bitwise_not(F.coalesce("taken", F.lit(0).cast("long"))))
    return (meetings(located(graph, diseases), opposed, known, "word").groupBy("share", "disease_id", "word")
            .agg(F.bit_or(F.when(~F.col("drug"), F.col("mask"))).alias("reached"),
                 F.bit_or(F.when(F.col("drug"), F.col("mask"))).alias("taken"))
            .select("disease_id", "word", rest.alias("mask")).where("mask != 0"))


def candidate_pairs(graph: Graph, diseases: DataFrame | None = None) -> DataFrame:
    """Distinct (disease_id, compound_id) treatment candidates.

    One opposite path is enough and same-direction paths do not cancel it.
    """
    bits = node_bits(compound_gene_steps(graph), "compound_id")
    return members(_candidate_sets(graph, bits, diseases), bits).select("disease_id", "compound_id")


def candidate_counts(graph: Graph) -> DataFrame:
    """(disease_id, candidates) of every disease with a treatment candidate."""
    bits = node_bits(compound_gene_steps(graph), "compound_id")
    return _candidate_sets(graph, bits, None).groupBy("disease_id").agg(
        F.sum(F.bit_count("mask")).alias("candidates"))


def treatment_candidates(graph: Graph, diseases: DataFrame | None = None) -> DataFrame:
    """disease_id, compound_id, compound_name (stored name, not title-cased)."""
    bits = node_bits(compound_gene_steps(graph), "compound_id")
    named = bits.join(graph.nodes.select(F.col("id").alias("compound_id"),
                                         F.col("name").alias("compound_name")), "compound_id")
    return members(_candidate_sets(graph, bits, diseases), named).select(
        "disease_id", "compound_id", "compound_name")


def path_counts(graph: Graph, diseases: DataFrame | None = None) -> DataFrame:
    """Per disease with at least one, the number of opposite paths, known drugs
    included, without listing the paths: compounds are first counted per
    (gene, direction), then summed per anatomy and last per disease."""
    per_gene = compound_gene_steps(graph).groupBy("gene_id", "compound_rel").agg(
        F.count(F.lit(1)).alias("compounds"))
    per_anatomy = (regulated(graph).join(per_gene, ["gene_id", "compound_rel"])
                   .groupBy("anatomy_id").agg(F.sum("compounds").alias("compounds")))
    return (located(graph, diseases).join(per_anatomy, "anatomy_id")
            .groupBy("disease_id").agg(F.sum("compounds").alias("paths")))


def support(graph: Graph, diseases: DataFrame | None = None) -> DataFrame:
    """(disease_id, compound_id, genes, anatomies, paths, known) for every pair with an opposite
    path, known drugs included: distinct supporting genes, distinct anatomies and the number
    of paths.

    A compound's genes are numbered, and 64 of them share a word. What it does to an anatomy
    doesn't depend on the disease, so that is gathered first, as sets of genes. They are
    united for each disease of the anatomy, and neither genes nor paths are listed.
    """
    number = F.dense_rank().over(Window.partitionBy("compound_id").orderBy("gene_id")) - 1
    acts = compound_gene_steps(graph).withColumn("number", number).select(
        "compound_id", "compound_rel", "gene_id", F.floor(F.col("number") / MASK_BITS).alias("word"),
        F.expr(f"shiftleft(1L, cast(number % {MASK_BITS} as int))").alias("mask"))
    # An anatomy counts with the first of its words only.
    place = F.row_number().over(Window.partitionBy("anatomy_id", "compound_id").orderBy("word"))
    opposed = (regulated(graph).join(acts, ["gene_id", "compound_rel"]).repartition("anatomy_id", "compound_id")
               .groupBy("anatomy_id", "compound_id", "word")
               .agg(F.bit_or("mask").alias("mask"), F.count(F.lit(1)).alias("paths"))
               .withColumn("first", (place == 1).cast("int")))
    pair = ("share", "disease_id", "compound_id")
    return (meetings(located(graph, diseases), opposed, known_drugs(graph)).groupBy(*pair, "word")
            .agg(F.bit_or("mask").alias("mask"), F.sum("first").alias("first"), F.sum("paths").alias("paths"),
                 F.max("drug").alias("drug"))
            .groupBy(*pair).agg(F.sum(F.bit_count("mask")).alias("genes"), F.sum("first").alias("anatomies"),
                                F.sum("paths").alias("paths"), F.max("drug").alias("known"))
            .where("paths is not null").drop("share"))


def candidate_support(graph: Graph, diseases: DataFrame | None = None) -> DataFrame:
    """Per candidate pair: distinct supporting genes, distinct anatomies and
    the number of opposite paths, without listing the paths."""
    return support(graph, diseases).where("not known").drop("known")


def weighted_scores(graph: Graph, damping: float = DAMPING) -> DataFrame:
    """(disease_id, compound_id, score, known) for every pair with an opposite path, known
    drugs included. A path's weight is the product of its relationships' weights,
    (m * n) ** -damping for ends with m and n relationships of that type.

    Weights are added up per anatomy and compound before the last step, so paths are never
    listed. A gene that very many compounds regulate is split into blocks.
    """
    rels = graph.rels("DlA", *OPPOSING, *OPPOSING.values())
    out = rels.groupBy("rel_type", "source").agg(F.count(F.lit(1)).alias("m"))
    into = rels.groupBy("rel_type", "target").agg(F.count(F.lit(1)).alias("n"))
    weight = F.pow(F.col("m") * F.col("n"), F.lit(-damping)).alias("weight")
    weighted = materialize(rels.join(out, ["rel_type", "source"]).join(into, ["rel_type", "target"])
                           .select("source", "source_kind", "rel_type", "target", "target_kind", "n", weight),
                           "weighted-relationships")

    def step(source: str, target: str, *rel_types: str) -> DataFrame:
        return weighted.where(F.col("rel_type").isin(*rel_types) & (F.col("source_kind") == source)
                              & (F.col("target_kind") == target))

    located = step(DISEASE, ANATOMY, "DlA").select(
        F.col("source").alias("disease_id"), F.col("target").alias("anatomy_id"), F.col("weight").alias("w1"))
    opposing = F.create_map(*[F.lit(x) for kv in OPPOSING.items() for x in kv])
    levels = step(ANATOMY, GENE, *OPPOSING).select(
        F.col("source").alias("anatomy_id"), F.col("target").alias("gene_id"),
        opposing[F.col("rel_type")].alias("compound_rel"), F.col("weight").alias("w2"))
    blocks = F.ceil(F.col("n") / COMPOUNDS_PER_BLOCK).cast("int")
    acts = step(COMPOUND, GENE, *OPPOSING.values()).select(
        F.col("source").alias("compound_id"), F.col("target").alias("gene_id"),
        F.col("rel_type").alias("compound_rel"), F.col("weight").alias("w3"),
        F.pmod(F.xxhash64("source"), blocks).cast("int").alias("block"))
    regulated = into.select(F.col("target").alias("gene_id"), F.col("rel_type").alias("compound_rel"),
                            F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    opposed = (levels.join(regulated, ["gene_id", "compound_rel"]).join(acts, ["gene_id", "compound_rel", "block"])
               .groupBy("anatomy_id", "compound_id").agg(F.sum(F.col("w2") * F.col("w3")).alias("reach")))
    return (meetings(located, opposed, known_drugs(graph)).groupBy("share", "disease_id", "compound_id")
            .agg(F.sum(F.col("w1") * F.col("reach")).alias("score"), F.max("drug").alias("known"))
            .where("score is not null").select("disease_id", "compound_id", "score", "known"))
