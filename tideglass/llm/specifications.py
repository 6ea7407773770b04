"""DuckDB reference SQL for the queries whose full result can be expressed in plain SQL."""

EXACT_DUPLICATES = """
SELECT
    doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))),
        lambda before: array_to_string(words[before + 1:before + 3], ' ')
    )) AS shingles
    FROM worded
), elements AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM elements AS one JOIN elements AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON reached = links.doc_id
)
SELECT
    doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
"""

CONVERSATION_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT
        conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS transcript,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learned,
        sum(length('<turn>' || role || '<says>' || text || '</turn>'))::BIGINT AS turn_chars
    FROM turns
    GROUP BY conv_id
)
SELECT
    conv_id, n_turns, sha256(transcript) AS turns_sha256, length(learned) AS loss_chars,
    sha256(learned) AS loss_sha256,
    length('<chat></chat>') + turn_chars
        + len(regexp_extract_all(transcript, '\\|</?chat>|</?turn>|<says>')) AS formatted_chars
FROM joined
"""

COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang, unnest(list_transform(
            range(len(words) - size + 1), lambda before: words[before + 1:before + size]
        )) AS phrase
        FROM pieces, (VALUES (1), (2), (3)) AS sizes(size)
    )
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(phrase) = 1 GROUP BY lang
), candidates AS (
    SELECT lang, phrase, f AS a FROM counts WHERE len(phrase) > 1 AND f >= 10
), enclosed AS (
    SELECT lang, unnest([phrase[1:2], phrase[2:3]]) AS phrase, a AS longer
    FROM candidates WHERE len(phrase) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(phrase))) AS cut
    FROM candidates AS own
    WHERE NOT EXISTS (
        FROM enclosed WHERE lang = own.lang AND phrase = own.phrase AND 100 * longer >= 50 * own.a
    )
), scored AS (
    SELECT
        cuts.lang, array_to_string(cuts.phrase, ' ') AS phrase, a, head.f AS l, tail.f AS r, cut,
        ((1000000::HUGEINT * a * a) // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.phrase = cuts.phrase[:cut]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.phrase = cuts.phrase[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score, cut
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""

_NEAREST_CENTROIDS = """
    SELECT *, list_sum(list_transform(piece, lambda x, i: (x - entry[i]) * (x - entry[i]))) AS d
    FROM pieces JOIN book_{0} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY d, place) = 1
""".format

_LLOYD_ITERATION = """
    SELECT part, place, coalesce(mean, entry) AS entry
    FROM book_{0} LEFT JOIN (
        SELECT part, place, list(component ORDER BY position) AS mean
        FROM (
            SELECT part, place, position, floor(sum(x) / count(*))::BIGINT AS component
            FROM ({1}), unnest(piece) WITH ORDINALITY AS components(x, position)
            GROUP BY ALL
        )
        GROUP BY ALL
    ) USING (part, place)
""".format

PRODUCT_CODES = f"""
WITH vectors AS (
    SELECT
        vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS whole,
        len(embedding) // 16 AS width, row_number() OVER (ORDER BY vec_id) - 1 AS turn
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), pieces AS (
    SELECT vec_id, label, turn, part, whole[part * width + 1:(part + 1) * width] AS piece
    FROM vectors, range(16) AS parts(part)
), book_0 AS (
    SELECT part, turn AS place, piece AS entry FROM pieces WHERE turn < 64
), book_1 AS MATERIALIZED ({_LLOYD_ITERATION(0, _NEAREST_CENTROIDS(0))}
), book_2 AS MATERIALIZED ({_LLOYD_ITERATION(1, _NEAREST_CENTROIDS(1))})
SELECT
    vec_id, string_agg(printf('%02x', place), '' ORDER BY part) AS code, sum(d)::BIGINT AS error,
    (sum(sum(d)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(entry, ','), ',' ORDER BY part, place)) FROM book_2)
        AS codebooks_sha256
FROM ({_NEAREST_CENTROIDS(2)})
GROUP BY vec_id, label
"""
