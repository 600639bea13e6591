"""Monthly and per-site topic reports, checked against a direct computation from inferred topics."""

from collections import Counter, defaultdict

from topicweave.plans import news
from topicweave.session import read_table


def strongest(dist):
    if not any(w != 0 for w in dist):
        return None
    return max(range(len(dist)), key=lambda i: (dist[i], -i))


def test_reports_match_direct_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    bundle = news.ensure_bundle(spark, data_dir)
    dists = {(r["doc_id"], r["crawled_at"]): r["dist"] for r in news.infer_topics(spark, data_dir).collect()}
    meta = {}
    for r in read_table(spark, data_dir, "news_docs").select("doc_id", "crawled_at", "published_at", "source").collect():
        meta[(r["doc_id"], r["crawled_at"])] = (r["published_at"], r["source"])

    by_month, by_source = Counter(), Counter()
    for key, dist in dists.items():
        code = strongest(dist)
        if code is None:
            continue
        published, source = meta[key]
        by_source[(source, code)] += 1
        if published is not None:
            by_month[(published.replace(day=1, hour=0, minute=0, second=0, microsecond=0), code)] += 1

    def check(rows, counts, group_col):
        totals = defaultdict(int)
        for (g, _), n in counts.items():
            totals[g] += n
        got = {(r[group_col], r["code"]): (r["n"], r["share"], r["name"]) for r in rows}
        assert set(got) == set(counts)
        for k, (n, share, name) in got.items():
            assert n == counts[k]
            assert abs(share - n / totals[k[0]]) < 1e-12
            assert name == bundle.names[k[1]]

    check(news.topic_share_by_month(spark, data_dir).collect(), by_month, "month")
    check(news.source_topic_profile(spark, data_dir).collect(), by_source, "source")
