"""Duplicate-account detection: shared e-mail domains, shared team members, same contact, similar names.

Pair outputs are inherently quadratic in the size of a matching group, so
pairs are generated with hot groups split across tasks
(``operators.pairs``).  Similar names are found without comparing all pairs:
two strings within one edit share a single-deletion variant (either the
same position deleted from both, or the longer one with a character deleted
equals the shorter one), and two within more edits share a piece, so names are
joined on 64-bit hashes of these and the candidates are verified with
``levenshtein``.  Clusters
use star edges per group and iterative minimum-label propagation, never the
pair lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.names import normalize_company_name
from churnlens.operators.graph import connected_components
from churnlens.operators.pairs import DEFAULT_BLOCK, in_blocks, pairs_sharing_key, shuffled, star_edges

#: Contact e-mail domains too common to link accounts (free-mail and placeholder domains).
GENERIC_DOMAINS = (
    "gmail.com", "yahoo.com", "hotmail.com", "outlook.com", "startup.co", "corp.net",
    "company.io", "tech.dev", "enterprise.com", "mailbox.example", "inbox.example", "post.example",
)

PAIR_COLUMNS = ("id_1", "company_1", "id_2", "company_2")


def email_domain(email: F.Column) -> F.Column:
    """Text between the first and second ``@`` as stored; ``''`` when there is no ``@``; null for null."""
    return F.split_part(email, F.lit("@"), F.lit(2))


def _with_names(pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    names = accounts.select("customer_id", "company_name")
    a = names.select(F.col("customer_id").alias("id_1"), F.col("company_name").alias("company_1"))
    b = names.select(F.col("customer_id").alias("id_2"), F.col("company_name").alias("company_2"))
    return pairs.join(shuffled(a), "id_1").join(shuffled(b), "id_2")


def domain_pairs(accounts: DataFrame, generic_domains: Sequence[str] = GENERIC_DOMAINS,
                 block: int = DEFAULT_BLOCK) -> DataFrame:
    rows = accounts.select("customer_id", email_domain(F.col("contact_email")).alias("domain")).where(
        ~F.col("domain").isin(list(generic_domains))
    )
    return pairs_sharing_key(rows, "domain", "customer_id", block).select(
        "id_1", "id_2", F.concat(F.lit("Matching Email Domain: "), F.col("domain")).alias("match_reason")
    )


def _known_members(team_members: DataFrame, accounts: DataFrame) -> DataFrame:
    return team_members.select("customer_id", "email").join(shuffled(accounts.select("customer_id")), "customer_id", "left_semi")


def team_pairs(team_members: DataFrame, accounts: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    rows = _known_members(team_members, accounts)
    return pairs_sharing_key(rows, "email", "customer_id", block).select(
        "id_1", "id_2", F.concat(F.lit("Overlapping Team Member Email: "), F.col("email")).alias("match_reason")
    )


def duplicate_accounts(accounts: DataFrame, team_members: DataFrame,
                       generic_domains: Sequence[str] = GENERIC_DOMAINS, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Account pairs sharing a non-generic contact e-mail domain or a team-member e-mail.

    One row per distinct ``(id_1, id_2, match_reason)`` with ``id_1 < id_2``.
    Domains compare exactly as stored; addresses without ``@`` share the
    domain ``''``.
    """
    pairs = domain_pairs(accounts, generic_domains, block).unionByName(team_pairs(team_members, accounts, block))
    return _with_names(pairs.distinct(), accounts).select(*PAIR_COLUMNS, "match_reason")


def same_contact_accounts(accounts: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Account pairs with an identical non-null contact name (exact comparison)."""
    rows = accounts.select("customer_id", "contact_name")
    pairs = pairs_sharing_key(rows, "contact_name", "customer_id", block).select(
        "id_1", "id_2", F.concat(F.lit("Matching Contact Name: "), F.col("contact_name")).alias("match_reason")
    )
    return _with_names(pairs, accounts).select(*PAIR_COLUMNS, "match_reason")


def _normalized(accounts: DataFrame) -> DataFrame:
    return accounts.select("customer_id", normalize_company_name(F.col("company_name")).alias("norm")).where(
        F.length("norm") > 0
    )


def names_sharing_a_piece(names: DataFrame, max_edits: int) -> DataFrame:
    """``(name_1, name_2)``, ``name_1 < name_2``, with all pairs within ``max_edits`` edits and few others.

    A name is cut into one piece more than there are edits, so one of them is whole in
    every name within reach.  All names are indexed by their length and pieces.  A name
    then looks up the parts of itself that may be a piece of another name no longer than
    itself: the shift of a piece costs edits before it, and what remains of the
    difference in length costs edits after it, which leaves few places.
    """
    length = F.length("norm")
    hashed = lambda size, piece, start, end: F.xxhash64(size, F.lit(piece), F.substring(F.col("norm"), (start + 1).cast("int"), (end - start).cast("int")))
    border = lambda size, piece: F.floor(size * piece / (max_edits + 1))
    pieces = F.array(*(hashed(length, i, border(length, i), border(length, i + 1)) for i in range(max_edits + 1)))
    probes = []
    for shorter in range(max_edits + 1):
        size = length - shorter
        for shift in (s for s in range(-max_edits, max_edits + 1) if abs(s) + abs(s - shorter) <= max_edits):
            for i in range(max_edits + 1):
                start, end = border(size, i) + shift, border(size, i + 1) + shift
                probes.append(F.when((size > 0) & (start >= 0) & (end <= length), hashed(size, i, start, end)))
    indexed = names.select(F.col("norm").alias("a"), F.explode(F.array_distinct(pieces)).alias("piece"))
    probing = names.select(F.col("norm").alias("b"), F.explode(F.array_distinct(F.array_compact(F.array(*probes)))).alias("piece"))
    found = indexed.join(shuffled(probing), "piece").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", max_edits) >= 0))
    return found.select(F.least("a", "b").alias("name_1"), F.greatest("a", "b").alias("name_2")).distinct()


def names_sharing_a_variant(names: DataFrame) -> DataFrame:
    """``(name_1, name_2)``, ``name_1 < name_2``, with all pairs within one edit and hardly any others."""
    length = F.length("norm")
    variants = F.array_distinct(
        F.transform(
            F.sequence(F.lit(0), length),
            lambda i: F.xxhash64(
                F.when(i == 0, F.col("norm")).otherwise(
                    F.concat(F.substring(F.col("norm"), F.lit(1), i - 1), F.substring(F.col("norm"), i + 1, length))
                )
            ),
        )
    )
    keyed = names.select("norm", F.explode(variants).alias("h"))
    a = keyed.select(F.col("norm").alias("name_1"), "h")
    b = keyed.select(F.col("norm").alias("name_2"), "h")
    return a.join(shuffled(b), "h").where(F.col("name_1") < F.col("name_2")).select("name_1", "name_2").distinct()


def similar_name_pairs(names: DataFrame, max_edits: int = 1) -> DataFrame:
    """``(name_1, name_2, distance)`` for distinct names ``name_1 < name_2`` within ``max_edits`` edits.

    ``names`` holds one column ``norm`` of distinct non-empty names.  For one edit, names
    are matched by their variants without one character, which fewer names share than
    a piece; the number of variants rules this out for more edits.
    """
    candidates = names_sharing_a_variant(names) if max_edits == 1 else names_sharing_a_piece(names, max_edits)
    dist = F.levenshtein("name_1", "name_2", max_edits)
    return candidates.select("name_1", "name_2", dist.alias("distance")).where(F.col("distance") >= 0)


def similar_name_accounts(accounts: DataFrame, max_edits: int = 1, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Account pairs whose normalised company names are within ``max_edits`` character edits.

    An edit inserts, deletes or replaces one character; identical normalised
    names have distance 0.  Names that normalise to empty are skipped.
    """
    norm = _normalized(accounts)
    same = pairs_sharing_key(norm, "norm", "customer_id", block).select(
        "id_1", "id_2", F.lit(0).alias("edit_distance")
    )
    names = norm.select("norm").distinct()
    near = similar_name_pairs(names, max_edits)
    # A name that many accounts share comes in blocks; every two blocks of near-equal names meet on their own.
    placed = in_blocks(norm, "norm", "customer_id", block)
    blocks = placed.groupBy("norm").agg(F.max("blocks").alias("blocks"))
    for name, at in (("name_1", "block_1"), ("name_2", "block_2")):
        near = near.join(shuffled(blocks.withColumnRenamed("norm", name)), name).withColumn(at, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    x = placed.select(F.col("norm").alias("name_1"), F.col("block").alias("block_1"), F.col("customer_id").alias("x"))
    y = placed.select(F.col("norm").alias("name_2"), F.col("block").alias("block_2"), F.col("customer_id").alias("y"))
    cross_name = near.join(shuffled(x), ["name_1", "block_1"]).join(shuffled(y), ["name_2", "block_2"]).select(
        F.least("x", "y").alias("id_1"), F.greatest("x", "y").alias("id_2"), F.col("distance").alias("edit_distance")
    )
    pairs = same.unionByName(cross_name)
    return _with_names(pairs, accounts).select(*PAIR_COLUMNS, F.col("edit_distance").cast("int"))


def duplicate_account_clusters(accounts: DataFrame, team_members: DataFrame,
                               generic_domains: Sequence[str] = GENERIC_DOMAINS) -> DataFrame:
    """Connected components of all duplicate signals: one row per linked account.

    ``cluster_id`` is the smallest customer id of the component and
    ``cluster_size`` its number of accounts.  Group signals contribute star
    edges (member to the group's smallest id), which connect the same
    accounts as all pairs of the group.
    """
    dom = accounts.select("customer_id", email_domain(F.col("contact_email")).alias("k")).where(
        ~F.col("k").isin(list(generic_domains))
    )
    team = _known_members(team_members, accounts).select("customer_id", F.col("email").alias("k"))
    contact = accounts.select("customer_id", F.col("contact_name").alias("k"))
    norm = _normalized(accounts)
    name_group = norm.select("customer_id", F.col("norm").alias("k"))
    edges = (
        star_edges(dom, "k", "customer_id")
        .unionByName(star_edges(team, "k", "customer_id"))
        .unionByName(star_edges(contact, "k", "customer_id"))
        .unionByName(star_edges(name_group, "k", "customer_id"))
    )
    hubs = norm.groupBy("norm").agg(F.min("customer_id").alias("hub"))
    near = similar_name_pairs(norm.select("norm").distinct())
    name_links = (
        near.join(shuffled(hubs.select(F.col("norm").alias("name_1"), F.col("hub").alias("src"))), "name_1")
        .join(shuffled(hubs.select(F.col("norm").alias("name_2"), F.col("hub").alias("dst"))), "name_2")
        .select("src", "dst")
    )
    labels = connected_components(edges.unionByName(name_links))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(shuffled(sizes), "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"), F.col("cluster_size").cast("long")
    )


def held_by_several(signals: DataFrame) -> DataFrame:
    """The distinct rows of ``signals(customer_id, kind, k)`` whose value ``k`` at least two accounts have.

    Kind and value are joined as one struct: so both sides are shuffled for the join
    itself, and Spark can split the rows of a value that very many accounts have.
    """
    signals, value = signals.where("k is not null"), F.struct("kind", "k").alias("value")
    held = signals.groupBy("kind", "k").agg(F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")).where("lowest < highest")
    found = signals.select("customer_id", value).join(shuffled(held.select(value)), "value", "left_semi")
    return found.select("customer_id", "value.kind", "value.k").distinct()


def consolidation_links(accounts: DataFrame, team_members: DataFrame,
                        generic_domains: Sequence[str] = GENERIC_DOMAINS) -> DataFrame:
    """``(src, dst)`` edges that connect accounts agreeing in at least two of address, contact and company name.

    An address is shared through the contact's e-mail domain or a team member's
    e-mail.  Two signals together are one combined key, whose accounts are
    linked to its smallest id; so large groups need no pairs.  Every link needs an
    address or contact that two accounts have, so all others are dropped first; the
    rest is kept in the checkpoint folder, as each of the joins below reads it.
    """
    domain = accounts.select("customer_id", F.lit("domain").alias("kind"), email_domain(F.col("contact_email")).alias("k")).where(~F.col("k").isin(list(generic_domains)))
    team = _known_members(team_members, accounts).select("customer_id", F.lit("member").alias("kind"), F.col("email").alias("k"))
    contact = accounts.select("customer_id", F.lit("contact").alias("kind"), F.col("contact_name").alias("k"))
    signals = held_by_several(domain.unionByName(team).unionByName(contact)).checkpoint()
    address, contact = signals.where("kind != 'contact'"), signals.where("kind = 'contact'")
    both = address.join(shuffled(contact.select("customer_id", F.col("k").alias("contact"))), "customer_id")
    same_contact = star_edges(both.select("customer_id", F.struct("kind", "k", "contact").alias("key")), "key", "customer_id")

    named = signals.join(shuffled(_normalized(accounts)), "customer_id")
    same_name = star_edges(named.select("customer_id", F.struct("kind", "k", "norm").alias("key")), "key", "customer_id")
    # Near-equal names: the smallest ids of the two names are linked wherever they share the other signal.
    hubs = named.groupBy("kind", "k", "norm").agg(F.min("customer_id").alias("hub"))
    near = similar_name_pairs(named.select("norm").distinct()).select("name_1", "name_2")
    ones = near.join(shuffled(hubs.select("kind", "k", F.col("norm").alias("name_1"), F.col("hub").alias("src"))), "name_1")
    near_name = ones.join(shuffled(hubs.select("kind", "k", F.col("norm").alias("name_2"), F.col("hub").alias("dst"))), ["name_2", "kind", "k"])
    return same_contact.unionByName(same_name).unionByName(near_name.select("src", "dst"))
