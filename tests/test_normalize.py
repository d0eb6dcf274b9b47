"""arXiv and Crossref normalization checked against an independent reading of the stored
payloads with the standard library."""
import json
import re
import xml.etree.ElementTree as ET

import pytest

from litspark.plans import pages as PP
from tests.test_pages import stored, summary

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        " \
     "        　"


def collapse(text):
    if text is None:
        return None
    out = re.sub(f"[{re.escape(WS)}]+", " ", text).strip(" ")
    return out or None


def bare_doi(raw):
    if raw is None:
        return None
    t = raw.strip(WS)
    t = re.sub(r"(?i)^(https://doi\.org/|http://doi\.org/|https://dx\.doi\.org/|doi:)", "", t, count=1)
    return t or None


def pack(**fields):
    kept = {k: v for k, v in sorted(fields.items()) if v not in (None, "", [])}
    return kept or None


def local(tag):
    return tag.rsplit("}", 1)[-1]


def arxiv_rows(data_dir, marker):
    for f in stored(data_dir).values():
        if f["provider"] != "arxiv" or not summary(f)[0]:
            continue
        entries = [e for e in ET.fromstring(f["payload"]) if local(e.tag) == "entry"]
        for pos, e in enumerate(entries):
            kids = {}
            for c in e:
                kids.setdefault(local(c.tag), []).append(c)

            def text(name, kids=kids):
                return kids[name][0].text if name in kids else None

            names = [(n.text or "").strip(WS) for a in kids.get("author", [])
                     for n in a if local(n.tag) == "name"]
            names = [n for n in names if n]
            links = [l.get("href") for l in kids.get("link", [])
                     if l.get("rel") == "alternate" and l.get("href")]
            url = links[0] if links else (text("id") or "").strip(WS) or None
            cats = [c.get("term") for c in kids.get("category", []) if c.get("term")]
            prim = kids["primary_category"][0].get("term") if "primary_category" in kids else None
            arxiv_id = url.rsplit("/abs/", 1)[-1] if url and marker in url else None
            venue = (text("journal_ref") or "").strip(WS) or "arXiv"
            yield (f["fetch_id"], pos, collapse(text("title")), names or None,
                   collapse(text("summary")), bare_doi(text("doi")), venue, url,
                   pack(arxiv_id=arxiv_id, categories=cats, primary_category=prim))


def crossref_rows(data_dir):
    for f in stored(data_dir).values():
        if f["provider"] != "crossref" or not summary(f)[0]:
            continue
        items = (json.loads(f["payload"]).get("message") or {}).get("items") or []
        for pos, r in enumerate(items):
            names = []
            for a in r.get("author") or []:
                name = " ".join(p for p in (a.get("given"), a.get("family")) if p).strip(WS)
                if name:
                    names.append(name)
            abstract = r.get("abstract")
            if abstract is not None:
                abstract = collapse(re.sub(r"<[^>]+>", "", abstract))
            titles = r.get("title") or []
            venues = r.get("container-title") or []
            yield (f["fetch_id"], pos, titles[0] if titles else None, names or None, abstract,
                   bare_doi(r.get("DOI")), venues[0] if venues else None, r.get("URL"),
                   pack(publisher=r.get("publisher"), type=r.get("type")),
                   r.get("is-referenced-by-count"))


def spark_rows(df, with_citations=False):
    cols = ["fetch_id", "pos", "title", "authors", "abstract", "doi", "venue", "url", "extra"]
    out = set()
    for r in df.select(*cols, "citations_count").collect():
        extra = json.loads(r["extra"]) if r["extra"] else None
        row = (r["fetch_id"], r["pos"], r["title"], tuple(r["authors"]) if r["authors"] else None,
               r["abstract"], r["doi"], r["venue"], r["url"],
               json.dumps(extra, sort_keys=True))
        out.add(row + ((r["citations_count"],) if with_citations else ()))
    return out


def freeze(rows, with_citations=False):
    out = set()
    for row in rows:
        base = row[:3] + (tuple(row[3]) if row[3] else None,) + row[4:8] + (
            json.dumps(row[8], sort_keys=True),)
        out.add(base + ((row[9],) if with_citations else ()))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_normalize_arxiv(spark, data_dir):
    got = spark_rows(PP.normalize_arxiv(spark, data_dir))
    assert got == freeze(arxiv_rows(data_dir, "arxiv.example/abs/"))


def test_normalize_crossref(spark, data_dir):
    got = spark_rows(PP.normalize_crossref(spark, data_dir), with_citations=True)
    assert got == freeze(crossref_rows(data_dir), with_citations=True)


def test_project_works_orders_types_and_fills(spark):
    from litspark.operators.normalize import project_works
    df = spark.createDataFrame([(1, "2020", "T")], "fetch_id long, year string, title string")
    out = project_works(df, ["year", "abstract", "title"], keep=("fetch_id",))
    assert out.columns == ["fetch_id", "title", "abstract", "year"]
    assert out.first()["year"] == 2020 and out.first()["abstract"] is None
    with pytest.raises(ValueError):
        project_works(df, ["nope"])


# Made-up pages: well-formed ones with an odd field, and malformed ones.
ODD_PAGES = [
    ("openalex", '{"results": [{"id": "W1", "title": "Kept", "authorships": {}}]}', True, 1),
    ("openalex", '{"results": {}}', True, 0),
    ("openalex", '{} junk', False, 0),
    ("openalex", "{'results': []}", False, 0),
    ("openalex", '[]', False, 0),
    ("crossref", '{"message": {"items": [{"DOI": "10.5072/a", "title": "text"}, {"DOI": "10.5072/b"}]}}', True, 2),
    ("arxiv", '<feed xmlns="http://www.w3.org/2005/Atom"><entry><id>x</id></entry></feed>', True, 1),
    ("arxiv", '<feed/> junk', False, 0),
    ("openalex", '{"results": [{"id": "W1", "id": "W2"}], "results": [{"id": "W3"}]}', True, 1),
    ("openalex", '{"results": [], "results": [{"id": "line\nbreak"}]}', False, 0),
    ("openalex", '{"results": [], "results": []', False, 0),
    ("arxiv", '<rss><item/></rss>', True, 0),
    ("arxiv", '<?xml version="1.0"?><feed><entry/></feed><?done now?> <!-- end -->\n', True, 1),
    ("arxiv", '<feed></feed><more/>', False, 0),
]


def test_an_odd_field_costs_only_itself(spark):
    from litspark.operators.normalize import parse_pages
    pages = spark.createDataFrame([(i, p, 200, body) for i, (p, body, _, _) in enumerate(ODD_PAGES)],
                                  "fetch_id long, provider string, status int, payload string")
    rows = {r["fetch_id"]: r for r in parse_pages(pages).collect()}
    for i, (_, body, good, n) in enumerate(ODD_PAGES):
        assert (rows[i]["good"], rows[i]["n_records"]) == (good, n), body
    assert rows[0]["works"][0]["w"]["title"] == "Kept"


@pytest.mark.parametrize("job", [PP.normalize_openalex, PP.ingested_works, PP.project_works])
def test_no_exchange_carries_payloads(spark, data_root, job, capsys):
    job(spark, f"{data_root}/sf0.01").explain("formatted")
    nodes = [node for node in capsys.readouterr().out.split("\n\n") if node.strip()]
    assert any("payload" in node for node in nodes)
    assert not [node for node in nodes if re.match(r"\s*\(\d+\) \w*Exchange", node) and "payload" in node]
