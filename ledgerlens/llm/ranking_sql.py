"""What ranked search returns, as SQL for DuckDB over ``documents`` and ``benchmark``."""

TOP_DOCUMENTS_SQL = r"""
with doc_terms as (
  select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
  from documents),
item_terms as (
  select item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
  from benchmark),
sizes as (select doc_id, count(*) as n from doc_terms group by doc_id),
totals as (select count(*) as docs, sum(n)::bigint as terms from sizes),
postings as (select term, doc_id, count(*) as tf from doc_terms group by term, doc_id),
weights as (
  select term, floor(1000 * ln((2 * any_value(docs) + 2)::double / (2 * count(*) + 1)))::bigint as w
  from postings, totals group by term),
asked as (select item_id, term, count(*) as repeats from item_terms group by item_id, term),
scored as (
  select item_id, doc_id,
         sum(repeats * w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::bigint as score
  from asked join weights using (term) join postings using (term) join sizes using (doc_id), totals
  group by item_id, doc_id)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
from scored where score > 0
qualify rank <= 20
"""
