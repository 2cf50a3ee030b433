import pytest

from daylake.plans.identity import run_device_identity_graph
from tests.conftest import data_dir


def _union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for dev, adid, cuid in rows:
        nodes = []
        if dev is not None:
            nodes.append(("d", dev))
        if adid is not None and not (set(c for c in adid if c.isdigit()) <= {"0"} and any(c.isdigit() for c in adid)):
            nodes.append(("a", adid))
        if cuid is not None:
            nodes.append(("c", cuid))
        for n in nodes:
            find(n)
        for n in nodes[1:]:
            ra, rb = find(nodes[0]), find(n)
            if ra != rb:
                parent[ra] = rb
    groups = {}
    for n in list(parent):
        if n[0] == "d":
            groups.setdefault(find(n), []).append(n[1])
    out = {}
    for devs in groups.values():
        for d in devs:
            out[d] = (min(devs), len(devs))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_components_match_union_find(spark, scale):
    d = data_dir(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{d}/app_events.parquet")
            .select("Device_ID", "Advertising_ID", "Customer_User_ID").distinct().collect()]
    expected = _union_find(rows)
    got = {r.Device_ID: (r.group_id, r.group_devices) for r in run_device_identity_graph(spark, d).collect()}
    assert got == expected


def test_long_chain_converges_to_its_smallest_device(spark):
    from daylake.plans.identity import device_identity_graph
    from daylake.schemas import APP_EVENT_COLUMNS
    import datetime as dt
    # made-up ids: devices d000..d199 linked in a chain through shared advertising ids
    rows = []
    for i in range(200):
        for adid in (f"a{i}", f"a{i + 1}"):
            r = {c: None for c in APP_EVENT_COLUMNS}
            r.update(Device_ID=f"d{199 - i:03d}", Advertising_ID=adid)
            rows.append(tuple(r[c] for c in APP_EVENT_COLUMNS) + (dt.date(2024, 3, 1),))
    schema = ", ".join(f"{c} string" for c in APP_EVENT_COLUMNS) + ", data_atualizacao date"
    got = {r.Device_ID: (r.group_id, r.group_devices) for r in device_identity_graph(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 200 and set(got.values()) == {("d000", 200)}
