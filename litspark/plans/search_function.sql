-- The ranked search as a SQL table function.
-- BM25 over the postings, document-frequency and corpus-statistics views that the catalog
-- writes once; capped with row_number() because LIMIT cannot take a parameter. The
-- provider and the query's tokens name the folders of postings and works that are read. A bad
-- argument raises an error while the folders are chosen, so no data is read for it.
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
    query STRING, provider STRING DEFAULT '{default}', count INT DEFAULT 10,
    page_size INT DEFAULT 0)
RETURNS TABLE ({columns})
RETURN
SELECT {select}
FROM (
  SELECT h.*, row_number() OVER (ORDER BY h.score DESC, h.record_id) AS hit_rank
  FROM (
    SELECT p.record_id, a.cap,
           SUM(CAST(FLOOR(1000000D * (LN(1D + (s.n_docs - d.df + 0.5D) / (d.df + 0.5D))
               * p.tf * 2.2D / (p.tf + 1.2D * (0.25D + 0.75D * p.dl / s.avgdl))) + 0.5D) AS BIGINT))
               AS score
    FROM (
      SELECT {source} AS source, count AS cap,
             regexp_extract_all(lower(query), r'[\p{{L}}\p{{N}}]+', 0) AS tokens
    ) a
    JOIN {stats} s ON s.source = a.source
    JOIN {dfs} d ON d.source = a.source AND array_contains(a.tokens, d.token)
    JOIN (
      SELECT * FROM {postings}
      WHERE array_contains(transform(regexp_extract_all(lower(query), r'[\p{{L}}\p{{N}}]+', 0),
                                     t -> CAST(pmod(xxhash64(t), {parts}) AS INT)), part)
        AND source = {source}
    ) p ON p.source = d.source AND p.token = d.token
    GROUP BY p.record_id, a.cap
  ) h
) r
JOIN (SELECT * FROM {works} WHERE source = {source}) w ON w.record_id = r.record_id
-- greatest() keeps the plan, and with it the check, for a count that no rank can meet.
WHERE r.hit_rank <= 1000 AND r.hit_rank <= greatest(r.cap, 1)
