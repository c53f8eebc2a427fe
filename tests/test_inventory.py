"""Cloud inventory: identity, conformance rules, unmanaged resources and exports."""

import json

from snapdiff import jobs
from tests.landed import Landing

SUB = "sub-1"


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def listed(land, listing_id, relation, rg, name, **extra):
    row = dict(listing_id=listing_id, relation=relation, subscription_id=SUB, resource_group=rg,
               name=name, account_name=None, location=None, kind=None, sku=None, properties=None)
    row.update(extra)
    land.rows["cloud_resources"].append(row)


def expected(land, expected_id, kind, rg, name, **extra):
    row = dict(expected_id=expected_id, kind=kind, subscription_id=SUB, resource_group=rg, name=name,
               account_name=None, location=None, storage_kind=None)
    row.update(extra)
    land.rows["expected_resources"].append(row)


def test_missing_drifted_and_conforming(spark, tmp_path):
    land = Landing()
    expected(land, 1, "resource_group", "rg", "rg", location="westeurope")
    listed(land, 10, "resources.resource_groups", "rg", "rg", location="westeurope",
           properties=json.dumps({"provisioningState": "Succeeded"}))
    expected(land, 2, "storage_account", "rg", "acct", location="westeurope", storage_kind="StorageV2")
    listed(land, 11, "storage.accounts", "rg", "ignored-name", location="westeurope", kind="StorageV2",
           sku=json.dumps({"name": "Standard_GRS", "tier": "Standard"}),
           properties=json.dumps({"primaryEndpoints": {"blob": "https://acct.blob.example.net/"}}))
    expected(land, 3, "file_share", "rg", "share", account_name="acct")
    # The same share listed twice, with a quoted quota and with a numeric one.
    listed(land, 12, "storage.file_shares", "rg", "share", account_name="acct",
           properties=json.dumps({"accessTier": "TransactionOptimized", "shareQuota": "5120"}))
    listed(land, 13, "storage.file_shares", "rg", "share", account_name="acct",
           properties=json.dumps({"accessTier": "TransactionOptimized", "shareQuota": 5120}))
    expected(land, 4, "container_registry", "rg", "acr")
    listed(land, 14, "container_registry.registries", "rg", "acr",
           sku=json.dumps({"name": "Standard", "tier": "Standard"}),
           properties=json.dumps({"adminUserEnabled": "true"}))
    expected(land, 5, "container_instance", "rg", "ci")
    listed(land, 15, "container_instances.container_groups", "rg", "extra",
           properties=json.dumps({"provisioningState": "Succeeded"}))
    listed(land, 16, "storage.accounts", "rg", "no-endpoint", properties="{}")
    root = land.write(spark, tmp_path)
    audit = rows(jobs.inventory_audit(spark, root), "expected_id", "n_found", "n_conforming", "status")
    assert audit == [(1, 1, 1, "conforming"), (2, 1, 0, "drifted"), (3, 2, 1, "conforming"),
                     (4, 1, 0, "drifted"), (5, 0, 0, "missing")]
    assert rows(jobs.resource_exists(spark, root), "expected_id", "passed") == [
        (1, True), (2, True), (3, False), (4, True), (5, False)]
    assert rows(jobs.unmanaged_resources(spark, root), "listing_id", "name") == [(15, "extra"), (16, None)]


def test_exports_attach_keys_to_their_own_workspace(spark, tmp_path):
    land = Landing()
    for i, name in enumerate(["ws-a", "ws-b"]):
        expected(land, i + 1, "log_analytics_workspace", "rg", name)
        listed(land, 20 + i, "log_analytics.workspaces", "rg", name,
               properties=json.dumps({"customerId": f"cid-{name}"}))
        # Made-up key values for the test.
        land.rows["cloud_keys"].append(dict(
            key_id=30 + i, relation="log_analytics.shared_keys", subscription_id=SUB,
            resource_group="rg", name=name, keys=None, primary_shared_key=f"key-{name}"))
    expected(land, 3, "storage_account", "rg", "acct")
    land.rows["cloud_keys"].append(dict(
        key_id=40, relation="storage.accounts_keys", subscription_id=SUB, resource_group="rg",
        name="acct", keys=json.dumps([{"keyName": "key1", "value": "first"}, {"value": "second"}]),
        primary_shared_key=None))
    root = land.write(spark, tmp_path)
    assert rows(jobs.inventory_exports(spark, root), "expected_id", "kind", "customer_id", "secret") == [
        (1, "log_analytics_workspace", "cid-ws-a", "key-ws-a"),
        (2, "log_analytics_workspace", "cid-ws-b", "key-ws-b"),
        (3, "storage_account", None, "first")]
