"""Link related records with different IDs using fuzzy matching and connected components."""

from pyspark.sql import DataFrame

from ledgersift.functions.reading import parse_as
from ledgersift.functions.text import extract_digits, is_not_blank, lower_code
from ledgersift.operators.components import group_by_shared_values
from ledgersift.operators.frames import summarise
from ledgersift.operators.joins import join_many_to_many, lookup
from ledgersift.operators.similarity import find_similar_pairs
from ledgersift.operators.staging import stage, stage_if_costly


def find_fuzzy_duplicates(customers: DataFrame) -> DataFrame:
    """Return all pairs of raw customers with the same birth date and a name edit distance of at most two.

    Non-unique IDs are left to the duplicate rules. Names are deduplicated per birth date before comparison.
    """
    name_expr = (
        "lower(concat(nullif(trim(first_name), ''), ' ', nullif(trim(last_name), '')))"
    )
    customers_by_id = summarise(
        customers.where(is_not_blank("customer_id")),
        ["customer_id"],
        copies="count(*)",
        born=f"max({parse_as('dob', 'date')})",
        name=f"max({name_expr})",
    )
    unique_customers = stage(
        customers_by_id.where("copies = 1")
        .select("customer_id", "born", "name")
        .dropna()
    )
    name_counts = summarise(unique_customers, ["born", "name"], bearers="count(*)")
    shared_birth_dates = summarise(name_counts, ["born"], names="count(*)").where(
        "names > 1"
    )
    fuzzy_matches = find_similar_pairs(
        lookup(name_counts, shared_birth_dates, ["born"], "semi"), ["born"], "name"
    )
    exact_matches = name_counts.where("bearers > 1").selectExpr(
        "born", "name AS text_a", "name AS text_b", "0 AS distance"
    )
    pairs = join_many_to_many(
        stage(fuzzy_matches.unionByName(exact_matches)),
        unique_customers.toDF("id_a", "born", "text_a"),
        ["born", "text_a"],
    )
    pairs = join_many_to_many(
        stage_if_costly(pairs),
        unique_customers.toDF("id_b", "born", "text_b"),
        ["born", "text_b"],
    )
    return pairs.where("distance > 0 OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS customer_id_a",
        "greatest(id_a, id_b) AS customer_id_b",
        "distance AS name_distance",
    )


def cluster_customer_identities(customers: DataFrame) -> DataFrame:
    """Assign each raw customer ID to a connected component based on shared tax IDs, phones or emails."""
    valid_customers = customers.where(is_not_blank("customer_id"))
    identifiers_expr = f"posexplode(array({extract_digits('tax_id')}, {extract_digits('phone')}, {lower_code('email')})) AS (kind, value)"
    identifiers = valid_customers.selectExpr("customer_id", identifiers_expr).where(
        "value != ''"
    )
    groups = group_by_shared_values(identifiers, "customer_id", ["kind", "value"])
    members = _with_groups(
        valid_customers.select("customer_id").distinct(), groups, "customer_id"
    )
    return members.selectExpr(
        "customer_id", "group_id AS cluster_id", "group_size AS cluster_size"
    )


def group_linked_cases(cases: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each Silver case to a group linked by shared payments, with its case and distinct payment counts."""
    links = links.select("case_id", "transaction_id")
    groups = group_by_shared_values(links, "case_id", ["transaction_id"])
    # A payment's cases are all in one group, so attribute it to the lowest case ID to avoid double counting.
    first_cases = summarise(links, ["transaction_id"], case_id="min(case_id)")
    case_payment_counts = summarise(first_cases, ["case_id"], payments="count(*)").join(
        groups, "case_id", "left"
    )
    group_payment_counts = summarise(
        case_payment_counts,
        ["coalesce(group_id, case_id) AS group_id"],
        payments="sum(payments)",
    )
    members = stage_if_costly(_with_groups(cases.select("case_id"), groups, "case_id"))
    return lookup(members, group_payment_counts, ["group_id"]).selectExpr(
        "case_id",
        "group_id",
        "group_size AS group_cases",
        "coalesce(payments, 0) AS group_transactions",
    )


def _with_groups(members: DataFrame, groups: DataFrame, id_column: str) -> DataFrame:
    """Add ``group_id`` and ``group_size`` to distinct members. Unlinked members form singleton groups."""
    memberships = members.join(groups, id_column, "left").selectExpr(
        id_column, f"coalesce(group_id, {id_column}) AS group_id"
    )
    sizes = summarise(groups, ["group_id"], followers="count(*)")
    return lookup(stage_if_costly(memberships), sizes, ["group_id"]).selectExpr(
        id_column, "group_id", "coalesce(followers, 0) + 1 AS group_size"
    )
