-- What is left of every document without the lines that ten or more documents share.
with numbered as (
    select doc_id, row_number() over () as document, string_split(coalesce(text, ''), chr(10)) as texts from documents
), lines as (
    select doc_id, document, unnest(texts) as line, unnest(range(len(texts))) as number from numbered
), keyed as (
    select *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key from lines
), frequent as (
    select key from keyed where key <> '' group by key having count(distinct document) >= 10
)
select any_value(doc_id) as doc_id, count(*) as n_lines, count(frequent.key) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by number) filter (where frequent.key is null), '')) as kept_sha256
from keyed left join frequent using (key)
group by document
