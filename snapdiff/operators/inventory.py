"""Cloud inventory checks: is every declared resource deployed, and as declared?

The six resource listings are normalised to one table with a common
identity: kind, subscription, resource group, parent and name. A file share's
parent is its storage account; other kinds have parent ''. A storage
account is identified by the account name in its blob endpoint URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.json import first_array_value, json_doc, json_matches, json_string
from snapdiff.functions.text import endpoint_account_name

# Listing relation of each resource kind.
KIND_OF_RELATION = {
    "resources.resource_groups": "resource_group",
    "storage.accounts": "storage_account",
    "log_analytics.workspaces": "log_analytics_workspace",
    "storage.file_shares": "file_share",
    "container_instances.container_groups": "container_instance",
    "container_registry.registries": "container_registry",
}
KEY_RELATION_OF_KIND = {
    "storage_account": "storage.accounts_keys",
    "log_analytics_workspace": "log_analytics.shared_keys",
}
IDENTITY = ["kind", "subscription_id", "resource_group", "parent", "name"]
NORMALISED_COLUMNS = ["listing_id", *IDENTITY[:3], "parent", "name", "location",
                      "account_kind", "sku", "properties"]


def _kind_of(relation: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for pair in KIND_OF_RELATION.items() for x in pair])
    return F.try_element_at(mapping, relation)


def normalise_resources(listed: DataFrame) -> DataFrame:
    """One row per listed resource with its kind, identity and raw property documents."""
    kind = _kind_of(F.col("relation"))
    blob = json_string(json_doc("properties"), "$.primaryEndpoints.blob")
    name = F.when(kind == "storage_account", endpoint_account_name(blob)).otherwise(F.col("name"))
    parent = F.when(kind == "file_share", F.col("account_name")).otherwise(F.lit(""))
    return listed.select(
        "listing_id", kind.alias("kind"), "subscription_id", "resource_group",
        parent.alias("parent"), name.alias("name"), "location",
        F.col("kind").alias("account_kind"), "sku", "properties",
    )


def expected_identity(expected: DataFrame) -> DataFrame:
    parent = F.when(F.col("kind") == "file_share", F.col("account_name")).otherwise(F.lit(""))
    return expected.select(
        "expected_id", "kind", "subscription_id", "resource_group", parent.alias("parent"),
        "name", F.col("location").alias("expected_location"), "storage_kind")


def conformance_rule() -> Column:
    """Whether a listed resource, joined to its expected row, has the required properties.

    The required values are those of the deployment's post-deploy checks.
    Text compares exactly, a quoted number or boolean fails, NULL fails.
    """
    props = json_doc("properties")
    sku = json_doc("sku")
    state_ok = json_matches(props, {"$.provisioningState": "Succeeded"})
    location_ok = F.col("location") == F.col("expected_location")
    rule = (
        F.when(F.col("kind") == "resource_group", location_ok & state_ok)
        .when(F.col("kind") == "storage_account",
              (F.col("account_kind") == F.col("storage_kind"))
              & json_matches(sku, {"$.name": "Standard_LRS", "$.tier": "Standard"}))
        .when(F.col("kind") == "log_analytics_workspace", location_ok)
        .when(F.col("kind") == "file_share",
              json_matches(props, {"$.accessTier": "TransactionOptimized", "$.shareQuota": 5120}))
        .when(F.col("kind") == "container_instance", state_ok)
        .when(F.col("kind") == "container_registry",
              json_matches(props, {"$.adminUserEnabled": True})
              & json_matches(sku, {"$.name": "Standard", "$.tier": "Standard"}))
    )
    return F.coalesce(rule, F.lit(False))


def audit(expected: DataFrame, listed: DataFrame) -> DataFrame:
    """Per expected resource: listed matches, conforming matches and a status."""
    exp = expected_identity(expected)
    res = normalise_resources(listed)
    matched = exp.join(res, IDENTITY, "left")
    counts = matched.groupBy("expected_id", "kind").agg(
        F.count("listing_id").alias("n_found"),
        F.count_if(F.col("listing_id").isNotNull() & conformance_rule()).alias("n_conforming"),
    )
    status = (F.when(F.col("n_found") == 0, F.lit("missing"))
              .when(F.col("n_conforming") > 0, F.lit("conforming"))
              .otherwise(F.lit("drifted")))
    return counts.select(
        "expected_id", "kind",
        F.col("n_found").cast("bigint").alias("n_found"),
        F.col("n_conforming").cast("bigint").alias("n_conforming"),
        status.alias("status"),
    )


def resource_exists(expected: DataFrame, listed: DataFrame) -> DataFrame:
    """Preflight: how many listed resources have each expected identity; one passes."""
    return audit(expected, listed).select(
        "expected_id", "n_found", (F.col("n_found") == 1).alias("passed"))


def resource_conformance(expected: DataFrame, listed: DataFrame) -> DataFrame:
    """Post-deploy: how many matches also have the required properties; one passes."""
    return audit(expected, listed).select(
        "expected_id", "n_conforming", (F.col("n_conforming") == 1).alias("passed"))


def unmanaged(expected: DataFrame, listed: DataFrame) -> DataFrame:
    """Listed resources that no expected resource declares."""
    exp = expected_identity(expected).select(*IDENTITY)
    return normalise_resources(listed).join(exp, IDENTITY, "left_anti").select(
        "listing_id", "kind", "subscription_id", "resource_group", "name")


def exports(expected: DataFrame, listed: DataFrame, keys: DataFrame) -> DataFrame:
    """Connection secrets of deployed storage accounts and workspaces.

    A key row attaches only to the resource with the same subscription,
    group and name, never to another resource of the subscription; of several
    such rows the one with the smallest ``key_id`` counts. The secrets stay in the returned data; nothing here logs them.
    """
    key_rel = F.create_map(*[F.lit(x) for pair in KEY_RELATION_OF_KIND.items() for x in pair])
    exp = expected.where(F.col("kind").isin(*KEY_RELATION_OF_KIND)).select(
        "expected_id", "kind", "subscription_id", "resource_group", "name",
        F.try_element_at(key_rel, F.col("kind")).alias("relation"))
    first = F.min_by(F.struct("keys", "primary_shared_key"), "key_id").alias("first")
    key_rows = keys.groupBy("relation", "subscription_id", "resource_group", "name").agg(first).select(
        "relation", "subscription_id", "resource_group", "name",
        first_array_value(json_doc("first.keys")).alias("first_key"), "first.primary_shared_key")
    workspaces = (
        normalise_resources(listed).where(F.col("kind") == "log_analytics_workspace")
        .groupBy("subscription_id", "resource_group", "name")
        .agg(F.min(json_string(json_doc("properties"), "$.customerId")).alias("customer_id"))
        .withColumn("kind", F.lit("log_analytics_workspace"))
    )
    ident = ["subscription_id", "resource_group", "name"]
    joined = exp.join(key_rows, ["relation", *ident]).join(workspaces, ["kind", *ident], "left")
    is_storage = F.col("kind") == "storage_account"
    return joined.select(
        "expected_id", "kind",
        F.when(is_storage, F.lit(None).cast("string")).otherwise(F.col("customer_id")).alias("customer_id"),
        F.when(is_storage, F.col("first_key")).otherwise(F.col("primary_shared_key")).alias("secret"),
    )
