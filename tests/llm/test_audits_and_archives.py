"""Filter audits, token alignment and web archives against brute-force versions on small made-up rows."""

import os
import random
import re
from base64 import b32encode
from collections import Counter, defaultdict
from hashlib import sha1
from itertools import permutations

from pyspark.sql import functions as F

from seclens.llm import alignment, archives, filter_audit, queries
from seclens.llm.common import stored

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_filter_audit_in_every_order(spark, docs):
    """Labels made up for the test; one text stands under several sources, and one row repeats."""
    docs = docs.unionByName(docs.where("doc_id = 183")).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    rows = docs.collect()
    labels = spark.createDataFrame([(r["doc_id"], i % 2, None if i % 5 == 0 else int(i % 3 == 0)) for i, r in enumerate(rows[::2]) if r["doc_id"]] * 2,
                                   "doc_id bigint, quality int, toxic int")
    flags = {r["doc_id"]: (r["quality"] == 1, r["toxic"] == 1) for r in labels.collect()}
    parts, seen = defaultdict(list), set()
    for r in sorted(rows, key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0)):
        text = r["text"] or ""
        words = WORDS.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        parts[r["source"] or ""].append((fails, *flags.get(r["doc_id"], (False, False))))
    found = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit_filters(docs, labels).collect()}
    assert len(found) == 600 * len(parts)
    for part, judged in parts.items():
        whole = Counter()
        for order in permutations("ABCDE"):
            left = judged
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if d[0][name]], [d for d in left if not d[0][name]]
                whole[name] += len(gone)
                r = found[part, "".join(order), step]
                fails = [d[0] for d in judged if d[0][name]]
                assert (r["kept"], r["removed"], r["redundant"]) == (len(left), len(gone), len(fails) - len(gone))
                assert r["unique_fails"] == sum(sum(f.values()) == 1 for f in fails)
                assert (r["good_lost"], r["toxic_lost"]) == (sum(d[1] for d in gone), sum(d[2] for d in gone))
        assert all(found[part, "".join(o), i]["shapley"] == whole[o[i - 1]] for o in permutations("ABCDE") for i in range(1, 6))
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_alignment_links_tokens_between_common_ends(spark, docs, texts, monkeypatch):
    odd = [(1001, "<|endoftext|> </s> <s> <0x41>", None, None, None), (1002, "a▁b", None, None, None), (1003, "=" * 900 + "\n\n  x", None, None, None)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    texts = {i: text for i, text in (texts | {r[0]: r[1] for r in odd}).items() if len(text or "") < 9000}
    folder = os.environ["TOKENIZER_DIR"]
    encoders = [alignment.byte_level(f"{folder}/byte_bpe_50k.json"), alignment.pieces(f"{folder}/piece_bpe_32k.model")]
    groups, links = {}, {}
    for doc_id, text in texts.items():
        ids = [encode(f" {text}" if i == 0 else text) if text else [] for i, (encode, _) in enumerate(encoders)]
        said = [[b"".join(table[t] for t in tokens[:n]) for n in range(len(tokens) + 1)] for tokens, (_, table) in zip(ids, encoders)]
        if text and said[0][-1] == said[1][-1] == f" {text}".encode():
            ends = [{len(s): i for i, s in enumerate(all_said)} for all_said in said]
            cuts = sorted(ends[0].keys() & ends[1].keys())
            cut = [[tokens[e[x]:e[y]] for tokens, e in zip(ids, ends)] for x, y in zip(cuts, cuts[1:])]
        else:
            cut = []
        groups[doc_id] = ";".join("|".join(",".join(map(str, part)) for part in group) for group in cut)
        links[doc_id] = [(a, b) for group in cut for a in group[0] for b in group[1]]
    assert groups[1002] == "" and groups[1001] and groups[1003]
    docs = docs.where(F.col("doc_id").isin(list(groups)))
    counts = Counter(pair for found in links.values() for pair in set(found))
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    for plain_links, broadcast_pairs in ((4096, 10**6), (2, 50), (4096, 0)):
        monkeypatch.setattr(alignment, "PLAIN_LINKS", plain_links)
        found = alignment.score_links(stored(alignment.align(docs), "aligned"), broadcast_pairs).collect()
        assert len(found) == len(groups)
        for r in found:
            pairs = links[r["doc_id"]]
            assert (r["groups"], r["n_links"]) == (groups[r["doc_id"]], len(pairs))
            assert (r["n_best"], r["count_sum"]) == (sum(counts[p] == most[p[0]] for p in pairs), sum(counts[p] for p in pairs))
    assert alignment.score_links(stored(alignment.align(docs.limit(0)), "aligned")).count() == 0


def test_archives_give_every_page_back(spark, tmp_path, monkeypatch):
    """Pages made up for the test; some payloads look like the ends and beginnings of records."""
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 500)
    tricky = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [(i, f"http://www.site{i % 4}.example:80/a?b={i % 3}#c", "<p>same</p>" if i % 2 else f"<p>{i} é</p>") for i in range(60)]
    pages += [(100, "https://x.example/a b\r\nc", tricky), (101, None, None), (102, "", ""), (103, "nothing", tricky), (None, "http://x.example", tricky)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("digest", F.lit("extra")).repartition(3)
    for smallest in (0, 5):
        folder = f"{tmp_path}/{smallest}"
        archives.write_archives(df, folder, F.timestamp_seconds(F.lit(5) - F.col("page_id") % 3), smallest)
        found = archives.capture_index(archives.read_archives(spark, folder), merged_captures=7).collect()
        assert len(found) == len(pages)
        order = [(r["url_key"], r["captured"]) for r in found]
        assert order == sorted(order)
        by_page = {r["page_id"]: r for r in found}
        for page_id, url, html in pages:
            payload, r = (html or "").encode(), by_page[page_id]
            equal = [p for p, _, other in pages if p is not None and (other or "") == (html or "")]
            response = max(equal) if page_id is not None and len(payload) >= smallest else page_id
            assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), b32encode(sha1(payload).digest()).decode())
            assert (r["record_type"], r["refers_to"]) == (("response", None) if response == page_id else ("revisit", response))
            with open(r["archive"].removeprefix("file:"), "rb") as archive:
                archive.seek(r["position"])
                assert archive.read(r["length"]).startswith(b"WARC/1.1\r\nWARC-Type: " + r["record_type"].encode())
    archives.write_archives(df.limit(0), f"{tmp_path}/none", F.lit(None).cast("timestamp"))
    assert archives.capture_index(archives.read_archives(spark, f"{tmp_path}/none")).count() == 0


def test_url_keys():
    assert archives.url_key("HTTPS://user@WWW.News.Example:443/A/b?q=1#x") == "example,news)/A/b?q=1"
    assert archives.url_key("http://example.org:8080") == "org,example:8080)/"
    assert archives.url_key(None) == archives.url_key("") == ""


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(3)
    runs = [sorted(draw.choices(range(30), k=draw.randint(0, 9))) for _ in range(13)]
    for n in range(14):
        assert list(archives.merge_runs(runs[:n], lambda x: x)) == sorted(sum(runs[:n], []))


def test_digests_of_the_stored_tables(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.align_tokenizers(spark, str(tmp_path)).collect()
    assert len(found) == docs.count() and all((len(r["groups_sha256"]) == 64) == (r["n_groups"] > 0) for r in found)
