from cardflow.plans import estimates
from cardflow.sources import tables as S


def test_identity_components_match_union_find(spark, odd):
    rows = S.stored(spark, odd).where("client_id is not null").select("client_id", "card_id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        parent.setdefault(r.client_id, r.client_id)
    by_card = {}
    for r in rows:
        if r.card_id is None:
            continue
        if r.card_id in by_card:
            a, b = find(r.client_id), find(by_card[r.card_id])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_card[r.card_id] = r.client_id
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.client_id: (r.component, r.size) for r in estimates.identity_components(spark, odd).collect()}
    assert got == want
