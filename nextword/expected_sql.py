"""Expected results as SQL (DuckDB dialect): what the jobs in ``nextword.jobs`` return.

Each constant is one complete query over the input tables, registered as
views under their names (``ngram_lines``, ``ngram_files``, ``stage_lines``,
``alphabets``, ``documents``).  They are written for clarity, not speed: one
window per file for the folds, plain joins everywhere.  The test suite runs
them in DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

# Shared chain.  ``folded`` holds one row per accepted record with its group
# ``g`` (a constant for a single corpus), ``gram`` and ``fold``; everything
# after it is grouped by ``g``.
_TAIL = r"""
grams AS (
    SELECT g, gram,
           CAST(count(*) FILTER (WHERE fold = 0) AS BIGINT) AS c0,
           CAST(count(*) FILTER (WHERE fold = 1) AS BIGINT) AS c1
    FROM folded GROUP BY g, gram
),
counts AS (
    SELECT g, gram, c0 + c1 AS r FROM grams
),
fold_counts AS (
    SELECT g, gram, 0 AS fold, c0 AS r_fold FROM grams WHERE c0 > 0
    UNION ALL
    SELECT g, gram, 1 AS fold, c1 AS r_fold FROM grams WHERE c1 > 0
),
joined AS (
    SELECT f.g, f.gram, f.fold, c.r, f.r_fold FROM fold_counts f JOIN counts c ON c.g IS NOT DISTINCT FROM f.g AND c.gram = f.gram
),
t_stats AS (
    SELECT g, fold, r_fold, CAST(sum(r - r_fold) AS BIGINT) AS t_r FROM joined GROUP BY g, fold, r_fold
),
n_stats AS (
    SELECT g, fold, r_fold, CAST(count(*) AS BIGINT) AS n_r FROM fold_counts GROUP BY g, fold, r_fold
),
total AS (
    SELECT g, CAST(count(*) AS BIGINT) AS n_total FROM folded GROUP BY g
),
fold_stats AS (
    SELECT g, r_fold AS r,
           CAST(coalesce(sum(t_r) FILTER (WHERE fold = 0), 0) AS BIGINT) AS t01,
           CAST(coalesce(sum(t_r) FILTER (WHERE fold = 1), 0) AS BIGINT) AS t10,
           CAST(coalesce(sum(n_r) FILTER (WHERE fold = 0), 0) AS BIGINT) AS n0,
           CAST(coalesce(sum(n_r) FILTER (WHERE fold = 1), 0) AS BIGINT) AS n1
    FROM (SELECT g, fold, r_fold, t_r, NULL::BIGINT AS n_r FROM t_stats
          UNION ALL SELECT g, fold, r_fold, NULL::BIGINT AS t_r, n_r FROM n_stats)
    GROUP BY g, r_fold
),
estimates AS (
    SELECT s.g, s.r, CAST(s.t01 + s.t10 AS DOUBLE) / (CAST(t.n_total AS DOUBLE) * CAST(s.n0 + s.n1 AS DOUBLE)) AS p
    FROM fold_stats s JOIN total t ON t.g IS NOT DISTINCT FROM s.g
),
scored AS (
    SELECT c.g, c.gram, c.r, coalesce(e.p, 0.0) AS p
    FROM counts c LEFT JOIN estimates e ON e.g IS NOT DISTINCT FROM c.g AND e.r = c.r
),
fields AS (
    SELECT g, gram, r,
           CASE WHEN gram = '' THEN [''] WHEN rtrim(gram, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(gram, ' '), ' ') END AS f
    FROM counts
),
words AS (
    SELECT g, gram, f[1] AS w1, f[2] AS w2, f[3] AS w3, f[1] || f[2] AS ctx FROM fields WHERE len(f) >= 3
),
predictions AS (
    SELECT w.g, w.gram, w.w1, w.w2, w.w3, w.ctx, s.p,
           CAST(row_number() OVER (PARTITION BY w.g, w.ctx ORDER BY s.p DESC, w.gram) AS INTEGER) AS rank
    FROM words w JOIN scored s ON s.g IS NOT DISTINCT FROM w.g AND s.gram = w.gram
)
"""

_NGRAM_HEAD = r"""
WITH lines AS (
    SELECT DISTINCT file_id, row_key, line FROM ngram_lines
),
records AS (
    SELECT file_id, row_key, split_part(line, chr(9), 1) AS gram
    FROM lines
    WHERE line IS NOT NULL AND NOT regexp_full_match(line, '\t+')
),
accepted AS (
    SELECT * FROM records WHERE regexp_full_match(gram, '[ \x{05D0}-\x{05EA}]*')
),
folded AS (
    SELECT 0 AS g, file_id, row_key, gram,
           CAST(row_number() OVER (PARTITION BY file_id ORDER BY row_key) % 2 AS INTEGER) AS fold
    FROM accepted
),
"""

_CORPUS = _NGRAM_HEAD + _TAIL

_ALPHABET_HEAD = r"""
WITH lines AS (
    SELECT DISTINCT file_id, row_key, line FROM ngram_lines
),
records AS (
    SELECT file_id, row_key, split_part(line, chr(9), 1) AS gram
    FROM lines
    WHERE line IS NOT NULL AND NOT regexp_full_match(line, '\t+')
),
member AS (
    SELECT a.alphabet, r.file_id, r.row_key, r.gram
    FROM records r CROSS JOIN (SELECT DISTINCT alphabet FROM alphabets) a
    WHERE NOT EXISTS (
        SELECT 1 FROM unnest(string_split(r.gram, '')) AS ch(c)
        WHERE ch.c <> '' AND NOT EXISTS (
            SELECT 1 FROM alphabets x
            WHERE x.alphabet = a.alphabet AND unicode(ch.c) BETWEEN x.first_code AND x.last_code
        )
    )
),
folded AS (
    SELECT alphabet AS g, file_id, row_key, gram,
           CAST(row_number() OVER (PARTITION BY alphabet, file_id ORDER BY row_key) % 2 AS INTEGER) AS fold
    FROM member
),
"""

_DOCUMENT_HEAD = r"""
WITH d AS (
    SELECT doc_id, lang, regexp_extract_all(lower(text), '[^ \t\r\n]+') AS t FROM documents WHERE text IS NOT NULL
),
positions AS (
    SELECT doc_id, lang, t, unnest(generate_series(1, len(t) - 2)) AS i FROM d
),
doc_records AS (
    SELECT doc_id AS split_id, lang, CAST(i - 1 AS BIGINT) AS pos, t[i] || ' ' || t[i + 1] || ' ' || t[i + 2] AS gram
    FROM positions
),
"""


def _documents_chain(grouped: bool) -> str:
    g = "lang" if grouped else "0"
    part = "lang, split_id" if grouped else "split_id"
    return (
        _DOCUMENT_HEAD
        + f"""folded AS (
    SELECT {g} AS g, split_id, pos, gram,
           CAST(row_number() OVER (PARTITION BY {part} ORDER BY pos) % 2 AS INTEGER) AS fold
    FROM doc_records WHERE regexp_full_match(gram, '[ a-z\\x{{DF}}-\\x{{F6}}\\x{{F8}}-\\x{{FF}}]*')
),
"""
        + _TAIL
    )


DOCUMENT_RECORDS = _DOCUMENT_HEAD.rstrip().rstrip(",") + "\nSELECT split_id, pos, gram FROM doc_records"
DOCUMENT_PREDICTIONS = (
    _documents_chain(False)
    + "SELECT gram, w1, w2, w3, ctx, p, rank FROM predictions ORDER BY ctx, p DESC, gram"
)
DOCUMENT_PREDICTIONS_BY_LANG = (
    _documents_chain(True)
    + "SELECT g AS lang, gram, w1, w2, w3, ctx, p, rank FROM predictions ORDER BY g, ctx, p DESC, gram"
)
# Each fold's records (g: the fold that is held out) alternate again and give a table of their own.
NEXT_WORD_ACCURACY = (
    _documents_chain(False).replace("folded AS (", "both_folds AS (").replace(
        _TAIL,
        """folded AS (
    SELECT 1 - fold AS g, gram,
           CAST(row_number() OVER (PARTITION BY split_id, fold ORDER BY pos) % 2 AS INTEGER) AS fold
    FROM both_folds
),
"""
        + _TAIL,
    )
    + """, held_out AS (
    SELECT b.fold, w.ctx, w.w3 FROM both_folds b JOIN words w ON w.gram = b.gram AND w.g = 1 - b.fold
)
SELECT CAST(f.fold AS INTEGER) AS fold, CAST(count(h.ctx) AS BIGINT) AS records, CAST(count(p.ctx) AS BIGINT) AS known,
       CAST(count(*) FILTER (WHERE p.w3 = h.w3) AS BIGINT) AS hits
FROM (VALUES (0), (1)) f(fold) LEFT JOIN held_out h ON h.fold = f.fold
LEFT JOIN predictions p ON p.g = h.fold AND p.ctx = h.ctx AND p.rank = 1
GROUP BY f.fold"""
)
ALPHABET_PREDICTIONS = (
    _ALPHABET_HEAD
    + _TAIL
    + "SELECT g AS alphabet, gram, w1, w2, w3, ctx, p, rank FROM predictions ORDER BY g, ctx, p DESC, gram"
)

TRIGRAM_COUNTS = _CORPUS + "SELECT gram, r FROM counts"
CORPUS_SIZE = _CORPUS + "SELECT n_total FROM total"
PARSED_RECORDS = _CORPUS + "SELECT file_id, row_key, gram FROM records"
HEBREW_RECORDS = _CORPUS + "SELECT file_id, row_key, gram FROM accepted"
RECORD_FOLDS = _CORPUS + "SELECT file_id, row_key, gram, fold FROM folded"
FOLD_COUNTS = _CORPUS + "SELECT gram, fold, r_fold FROM fold_counts"
JOINED_FOLD_COUNTS = _CORPUS + "SELECT gram, fold, r, r_fold FROM joined"
HELD_OUT_TOTALS = _CORPUS + "SELECT fold, r_fold, t_r FROM t_stats"
COUNT_OF_COUNTS = _CORPUS + "SELECT fold, r_fold, n_r FROM n_stats"
FOLD_STATS = _CORPUS + "SELECT r, t01, t10, n0, n1 FROM fold_stats"
ESTIMATES = _CORPUS + "SELECT r, p FROM estimates"
SCORED_TRIGRAMS = _CORPUS + "SELECT gram, r, p FROM scored"
TRIGRAM_WORDS = _CORPUS + "SELECT gram, w1, w2, w3, ctx FROM words"
MALFORMED_TRIGRAMS = (
    _CORPUS + "SELECT gram, CAST(len(f) AS INTEGER) AS n_words, r FROM fields WHERE len(f) < 3"
)
PREDICTIONS = _CORPUS + "SELECT gram, w1, w2, w3, ctx, p, rank FROM predictions ORDER BY ctx, p DESC, gram"
BEST_NEXT_WORD = _CORPUS + "SELECT ctx, gram, w3, p FROM predictions WHERE rank = 1"
SHARED_CONTEXTS = (
    _CORPUS
    + """SELECT ctx, CAST(count(DISTINCT (w1, w2)) AS BIGINT) AS n_pairs, CAST(count(*) AS BIGINT) AS n_grams
FROM words GROUP BY ctx HAVING count(DISTINCT (w1, w2)) >= 2"""
)
UNESTIMATED_TRIGRAMS = _CORPUS + "SELECT gram, r FROM counts WHERE r NOT IN (SELECT r FROM estimates)"
FOLD_BALANCE_BY_FILE = (
    _CORPUS
    + """SELECT file_id, CAST(count(*) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE fold = 0) AS BIGINT) AS fold0,
       CAST(count(*) FILTER (WHERE fold = 1) AS BIGINT) AS fold1
FROM folded GROUP BY file_id"""
)
COUNTS_TEXT = _CORPUS + "SELECT gram || chr(9) || CAST(r AS VARCHAR) AS line FROM counts"
FOLD_COUNTS_TEXT = (
    _CORPUS + "SELECT gram || '-' || CAST(fold AS VARCHAR) || chr(9) || CAST(r_fold AS VARCHAR) AS line FROM fold_counts"
)
CORPUS_LINES = "SELECT DISTINCT file_id, row_key, line FROM ngram_lines"
REPEATED_CORPUS_ROWS = """SELECT file_id, row_key, CAST(count(*) AS BIGINT) AS copies
FROM ngram_lines GROUP BY file_id, row_key HAVING count(*) > 1"""
ALPHABET_RECORDS = (
    _CORPUS
    + """SELECT a.alphabet, r.file_id, r.row_key, r.gram
FROM records r CROSS JOIN (SELECT DISTINCT alphabet FROM alphabets) a
WHERE NOT EXISTS (
    SELECT 1 FROM unnest(string_split(r.gram, '')) AS ch(c)
    WHERE ch.c <> '' AND NOT EXISTS (
        SELECT 1 FROM alphabets x
        WHERE x.alphabet = a.alphabet AND unicode(ch.c) BETWEEN x.first_code AND x.last_code
    )
)"""
)
FILE_VALIDATION = """WITH actual AS (
    SELECT file_id, CAST(count(DISTINCT row_key) AS BIGINT) AS actual_records FROM ngram_lines GROUP BY file_id
)
SELECT f.file_id, f.declared_records, coalesce(a.actual_records, 0) AS actual_records,
       CASE WHEN f.declared_records IS NULL THEN 'undeclared'
            WHEN coalesce(a.actual_records, 0) = f.declared_records THEN 'complete'
            WHEN coalesce(a.actual_records, 0) < f.declared_records THEN 'incomplete'
            ELSE 'excess' END AS status
FROM ngram_files f LEFT JOIN actual a USING (file_id)"""
ARRIVAL_ORDER = """SELECT f.file_id, f.file_no, f.written_at, f.landed_at,
       CAST(floor((epoch_us(f.landed_at) - epoch_us(f.written_at)) / 1000000.0) AS BIGINT) AS delay_seconds,
       EXISTS (SELECT 1 FROM ngram_files g WHERE g.written_at > f.written_at AND g.landed_at < f.landed_at)
           AS overtaken
FROM ngram_files f"""
FILTER_REPORT_BY_FILE = r"""WITH per_record AS (
    SELECT file_id, row_key, count(*) AS n, any_value(line) AS line FROM ngram_lines GROUP BY file_id, row_key
),
kinds AS (
    SELECT file_id, n,
           CASE WHEN line IS NULL THEN 0
                WHEN regexp_full_match(line, '\t+') THEN 1
                WHEN regexp_full_match(split_part(line, chr(9), 1), '[ \x{05D0}-\x{05EA}]*') THEN 2
                ELSE 3 END AS kind
    FROM per_record
)
SELECT file_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS records,
       CAST(sum(n) - count(*) AS BIGINT) AS copies,
       CAST(count(*) FILTER (WHERE kind = 0) AS BIGINT) AS null_lines,
       CAST(count(*) FILTER (WHERE kind = 1) AS BIGINT) AS tab_lines,
       CAST(count(*) FILTER (WHERE kind = 2) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE kind = 3) AS BIGINT) AS rejected
FROM kinds GROUP BY file_id"""
CONSISTENCY_CHECK = (
    _CORPUS
    + """, per_file AS (
    SELECT file_id, count(*) AS accepted, count(*) FILTER (WHERE fold = 1) - count(*) FILTER (WHERE fold = 0) AS gap
    FROM folded GROUP BY file_id
),
v AS (
    SELECT (SELECT n_total FROM total) AS n_total,
           CAST(coalesce((SELECT sum(r * (n0 + n1)) FROM fold_stats), 0) AS BIGINT) AS weighted,
           CAST(coalesce((SELECT sum(t01 + t10) FROM fold_stats), 0) AS BIGINT) AS held_out,
           CAST(coalesce((SELECT sum(c0 + c1) FROM grams WHERE c0 > 0 AND c1 > 0), 0) AS BIGINT) AS shared_r,
           CAST(coalesce((SELECT sum(gap) FROM per_file), 0) AS BIGINT) AS fold_gap,
           CAST((SELECT count(*) FROM per_file WHERE accepted % 2 = 1) AS BIGINT) AS odd_files
)
SELECT *, weighted = n_total AND held_out = shared_r AND fold_gap = odd_files AS ok FROM v"""
)
CORPUS_PROFILE = (
    _CORPUS
    + """, shared AS (
    SELECT ctx FROM words GROUP BY ctx HAVING count(DISTINCT (w1, w2)) >= 2
)
SELECT CAST((SELECT count(*) FROM records) AS BIGINT) AS records,
       (SELECT n_total FROM total) AS n_total,
       CAST(coalesce((SELECT sum(c0) FROM grams), 0) AS BIGINT) AS fold0,
       CAST(coalesce((SELECT sum(c1) FROM grams), 0) AS BIGINT) AS fold1,
       CAST((SELECT count(*) FROM counts) AS BIGINT) AS trigrams,
       CAST((SELECT count(*) FROM estimates) AS BIGINT) AS estimates,
       CAST((SELECT count(*) FROM counts WHERE r NOT IN (SELECT r FROM estimates)) AS BIGINT) AS unestimated,
       CAST((SELECT count(*) FROM fields WHERE len(f) < 3) AS BIGINT) AS malformed,
       (SELECT max(r) FROM counts) AS top_r,
       CAST((SELECT count(*) FROM shared) AS BIGINT) AS shared_contexts"""
)

COUNT_CLASS_CALIBRATION = (
    _CORPUS
    + """SELECT c.r, CAST(count(*) AS BIGINT) AS trigrams, any_value(e.p) IS NOT NULL AS has_estimate,
       coalesce(any_value(e.p), 0.0) AS p,
       CAST(c.r AS DOUBLE) / CAST((SELECT n_total FROM total) AS DOUBLE) AS relative_frequency
FROM counts c LEFT JOIN estimates e USING (r) GROUP BY c.r"""
)
CONTEXT_FANOUT = (
    _CORPUS
    + """, ws AS (SELECT w.ctx, w.w3, w.gram, s.r, s.p FROM words w JOIN scored s USING (gram))
SELECT ctx, CAST(count(*) AS BIGINT) AS n_grams, CAST(count(DISTINCT w3) AS BIGINT) AS n_words,
       CAST(sum(r) AS BIGINT) AS records, arg_min(gram, (-p, gram)) AS best_gram,
       CAST(arg_min(r, (-p, gram)) AS DOUBLE) / CAST(sum(r) AS DOUBLE) AS best_share
FROM ws GROUP BY ctx"""
)

# The printed probability: the shortest round-trip digits (DuckDB prints
# them as Python does), plain for 1e-3 <= p < 1e7, otherwise mantissa, E and
# exponent, zero as 0.0.
_PRINTED_P = """CASE
    WHEN p = 0 THEN '0.0'
    WHEN p >= 0.001 AND p < 10000000 THEN CASE WHEN contains(s, '.') THEN s ELSE s || '.0' END
    WHEN contains(s, 'e') THEN
        CASE WHEN contains(split_part(s, 'e', 1), '.') THEN split_part(s, 'e', 1) ELSE split_part(s, 'e', 1) || '.0' END
        || 'E' || CAST(CAST(split_part(s, 'e', 2) AS INTEGER) AS VARCHAR)
    ELSE substr(ltrim(split_part(s, '.', 2), '0'), 1, 1) || '.'
        || coalesce(nullif(substr(ltrim(split_part(s, '.', 2), '0'), 2), ''), '0')
        || 'E-' || CAST(length(split_part(s, '.', 2)) - length(ltrim(split_part(s, '.', 2), '0')) + 1 AS VARCHAR)
END"""
PREDICTIONS_TEXT = (
    _CORPUS
    + f""", printed AS (SELECT *, CAST(p AS VARCHAR) AS s FROM predictions)
SELECT CAST(row_number() OVER (ORDER BY ctx, p DESC, gram) AS BIGINT) AS seq,
       w1 || ' ' || w2 || ' ' || w3 || chr(9) || ({_PRINTED_P}) AS line
FROM printed"""
)

# Saved step text.
_STAGE = r"""
WITH s AS (
    SELECT DISTINCT run_id, relation, part_no, line_no, line FROM stage_lines
),
c AS (
    SELECT run_id, relation, part_no, line_no, line,
           CASE WHEN relation = 'total' THEN line ELSE regexp_replace(line, '\r$', '') END AS l
    FROM s
),
f AS (
    SELECT *, string_split(l, chr(9)) AS t FROM c
)
"""


def _num(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


def _dbl(expr: str) -> str:
    pattern = r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END)"


def _fold(expr: str) -> str:
    return f"(CASE WHEN {expr} IN ('0', '1') THEN CAST({expr} AS INTEGER) END)"



def _valid(relation: str) -> str:
    """SELECT of the valid lines of ``relation`` over the CTE ``f`` (status in ``ok``)."""
    return _parsed(relation) + " WHERE ok"


def _parsed(relation: str) -> str:
    """SELECT of every distinct line of ``relation`` with typed values and ``ok``/``short`` flags."""
    key = "run_id, relation, part_no, line_no, line"
    if relation == "counts":
        return f"""SELECT * FROM (SELECT {key}, t[1] AS gram, {_num('t[2]')} AS r,
    len(t) < 2 AS short, len(t) >= 2 AND {_num('t[2]')} IS NOT NULL AS ok
    FROM f WHERE relation = 'counts')"""
    if relation == "total":
        return f"""SELECT * FROM (SELECT {key}, {_num('line')} AS n_total,
    false AS short, {_num('line')} IS NOT NULL AS ok FROM f WHERE relation = 'total')"""
    if relation == "fold_counts":
        return f"""SELECT * FROM (SELECT {key},
    regexp_extract(t[1], '(?s)^(.*)-([^-]*)$', 1) AS gram,
    {_fold("regexp_extract(t[1], '(?s)^(.*)-([^-]*)$', 2)")} AS fold, {_num('t[2]')} AS r_fold,
    len(t) < 2 OR NOT contains(t[1], '-') AS short,
    len(t) >= 2 AND contains(t[1], '-') AND {_fold("regexp_extract(t[1], '(?s)^(.*)-([^-]*)$', 2)")} IS NOT NULL
        AND {_num('t[2]')} IS NOT NULL AS ok
    FROM f WHERE relation = 'fold_counts')"""
    if relation == "joined":
        return f"""SELECT * FROM (SELECT {key}, t[1] AS gram, {_num('q[1]')} AS r, {_fold('q[2]')} AS fold,
    {_num('q[3]')} AS r_fold, len(t) < 2 OR len(q) < 3 AS short,
    len(t) >= 2 AND len(q) >= 3 AND {_num('q[1]')} IS NOT NULL AND {_fold('q[2]')} IS NOT NULL
        AND {_num('q[3]')} IS NOT NULL AS ok
    FROM (SELECT *, string_split(rtrim(t[2], ' '), ' ') AS q FROM f WHERE relation = 'joined'))"""
    if relation in ("t_stats", "n_stats"):
        value = "t_r" if relation == "t_stats" else "n_r"
        return f"""SELECT * FROM (SELECT {key}, {_fold('q[1]')} AS fold, {_num('q[2]')} AS r_fold,
    {_num('t[2]')} AS {value}, len(t) < 2 OR len(q) < 2 AS short,
    len(t) >= 2 AND len(q) >= 2 AND {_fold('q[1]')} IS NOT NULL AND {_num('q[2]')} IS NOT NULL
        AND {_num('t[2]')} IS NOT NULL AS ok
    FROM (SELECT *, string_split(rtrim(t[1], ' '), ' ') AS q FROM f WHERE relation = '{relation}'))"""
    if relation == "estimates":
        return f"""SELECT * FROM (SELECT {key}, {_num('t[1]')} AS r, {_dbl('t[2]')} AS p, len(t) < 2 AS short,
    len(t) >= 2 AND {_num('t[1]')} IS NOT NULL AND {_dbl('t[2]')} IS NOT NULL AS ok
    FROM f WHERE relation = 'estimates')"""
    if relation == "scored":
        return f"""SELECT * FROM (SELECT {key}, t[1] AS gram, {_dbl('t[2]')} AS p, len(t) < 2 AS short,
    len(t) >= 2 AND {_dbl('t[2]')} IS NOT NULL AS ok FROM f WHERE relation = 'scored')"""
    raise ValueError(relation)


_STAGE_COLS = {
    "counts": "gram, r",
    "total": "n_total",
    "fold_counts": "gram, fold, r_fold",
    "joined": "gram, r, fold, r_fold",
    "t_stats": "fold, r_fold, t_r",
    "n_stats": "fold, r_fold, n_r",
    "estimates": "r, p",
    "scored": "gram, p",
}


def _reader(relation: str) -> str:
    return _STAGE + f"SELECT run_id, part_no, line_no, {_STAGE_COLS[relation]} FROM ({_valid(relation)})"


STAGE_COUNTS = _reader("counts")
STAGE_TOTAL = _reader("total")
STAGE_FOLD_COUNTS = _reader("fold_counts")
STAGE_JOINED = _reader("joined")
STAGE_T_STATS = _reader("t_stats")
STAGE_N_STATS = _reader("n_stats")
STAGE_ESTIMATES = _reader("estimates")
STAGE_SCORED = _reader("scored")
STAGE_QUARANTINE = _STAGE + " UNION ALL ".join(
    f"""SELECT run_id, relation, part_no, line_no, line, CASE WHEN short THEN 'short' ELSE 'bad_number' END AS reason
FROM ({_parsed(rel)}) WHERE NOT ok"""
    for rel in _STAGE_COLS
)
STEP_JOIN_TOTALS = _STAGE + f""", cv AS ({_valid('counts')}), fc AS ({_valid('fold_counts')}),
m AS (SELECT run_id, gram, max(r) AS r FROM cv GROUP BY run_id, gram)
SELECT fc.run_id, fc.part_no, fc.line_no, fc.gram, fc.fold, CAST(coalesce(m.r, 0) AS BIGINT) AS r, fc.r_fold
FROM fc LEFT JOIN m ON m.run_id = fc.run_id AND m.gram = fc.gram
WHERE fc.run_id IN (SELECT run_id FROM cv)"""
STEP_HELD_OUT_TOTALS = _STAGE + f"""SELECT run_id, fold, r_fold, CAST(sum(r - r_fold) AS BIGINT) AS t_r
FROM ({_valid('joined')}) GROUP BY run_id, fold, r_fold"""
STEP_COUNT_OF_COUNTS = _STAGE + f"""SELECT run_id, fold, r_fold, CAST(count(*) AS BIGINT) AS n_r
FROM ({_valid('fold_counts')}) GROUP BY run_id, fold, r_fold"""
STEP_ESTIMATES = _STAGE + f""", tot AS (
    SELECT run_id, max(n_total) AS n_total FROM ({_valid('total')}) GROUP BY run_id HAVING count(*) = 1
), st AS (
    SELECT run_id, fold, r_fold, t_r AS t, NULL::BIGINT AS n FROM ({_valid('t_stats')})
    UNION ALL SELECT run_id, fold, r_fold, NULL::BIGINT AS t, n_r AS n FROM ({_valid('n_stats')})
), k AS (
    SELECT run_id, r_fold AS r,
           CAST(coalesce(sum(t) FILTER (WHERE fold = 0), 0) AS BIGINT) AS t01,
           CAST(coalesce(sum(t) FILTER (WHERE fold = 1), 0) AS BIGINT) AS t10,
           CAST(coalesce(sum(n) FILTER (WHERE fold = 0), 0) AS BIGINT) AS n0,
           CAST(coalesce(sum(n) FILTER (WHERE fold = 1), 0) AS BIGINT) AS n1
    FROM st WHERE run_id IN (SELECT run_id FROM tot) GROUP BY run_id, r_fold
)
SELECT k.run_id, k.r, k.t01, k.t10, k.n0, k.n1,
       CASE WHEN CAST(tot.n_total AS DOUBLE) * CAST(k.n0 + k.n1 AS DOUBLE) <> 0
            THEN CAST(k.t01 + k.t10 AS DOUBLE) / (CAST(tot.n_total AS DOUBLE) * CAST(k.n0 + k.n1 AS DOUBLE))
            WHEN k.t01 + k.t10 > 0 THEN 'Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END AS p
FROM k JOIN tot USING (run_id)"""
STEP_SCORED = _STAGE + f""", e AS (SELECT run_id, r, max(p) AS p FROM ({_valid('estimates')}) GROUP BY run_id, r)
SELECT c.run_id, c.part_no, c.line_no, c.gram, c.r, coalesce(e.p, 0.0) AS p
FROM ({_valid('counts')}) c LEFT JOIN e ON e.run_id = c.run_id AND e.r = c.r"""
STEP_SORTED_PREDICTIONS = _STAGE + f""", w AS (
    SELECT run_id, part_no, line_no, gram, p,
           CASE WHEN gram = '' THEN [''] WHEN rtrim(gram, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(gram, ' '), ' ') END AS x
    FROM ({_valid('scored')})
)
SELECT run_id, part_no, line_no, gram, x[1] AS w1, x[2] AS w2, x[3] AS w3, x[1] || x[2] AS ctx, p,
       CAST(row_number() OVER (PARTITION BY run_id, x[1] || x[2]
            ORDER BY CASE WHEN isnan(p) THEN 1 ELSE 0 END DESC, p DESC, gram, part_no, line_no) AS INTEGER) AS rank
FROM w WHERE len(x) >= 3"""
FINISHED_RUNS = _STAGE + f""", cv AS MATERIALIZED ({_valid('counts')}), fc AS MATERIALIZED ({_valid('fold_counts')}),
tot AS (
    SELECT run_id, max(n_total) AS n_total FROM ({_valid('total')})
    WHERE run_id IN (SELECT run_id FROM cv) AND run_id IN (SELECT run_id FROM fc)
    GROUP BY run_id HAVING count(*) = 1
),
m AS (SELECT run_id, gram, max(r) AS r FROM cv GROUP BY run_id, gram),
e AS (
    SELECT run_id, fc.r_fold AS r, n_total, count(*) AS n, sum(CAST(coalesce(m.r, 0) AS HUGEINT) - fc.r_fold) AS t
    FROM fc JOIN tot USING (run_id) LEFT JOIN m USING (run_id, gram) GROUP BY run_id, fc.r_fold, n_total
),
est AS (
    SELECT run_id, r, CASE WHEN n_total > 0 THEN CAST(t AS DOUBLE) / (CAST(n_total AS DOUBLE) * CAST(n AS DOUBLE))
                           WHEN t > 0 THEN 'Infinity'::DOUBLE WHEN t < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END AS p
    FROM e
),
w AS (
    SELECT cv.run_id, part_no, line_no, gram, cv.r, string_split(rtrim(gram, ' '), ' ') AS w, coalesce(p, 0.0) AS p
    FROM cv JOIN tot USING (run_id) LEFT JOIN est ON est.run_id = cv.run_id AND est.r = cv.r
)
SELECT run_id, part_no, line_no, gram, r, w[1] AS w1, w[2] AS w2, w[3] AS w3, w[1] || w[2] AS ctx, p,
       CAST(row_number() OVER (PARTITION BY run_id, w[1] || w[2] ORDER BY p DESC, gram, part_no, line_no) AS INTEGER) AS rank
FROM w WHERE len(w) >= 3 ORDER BY run_id, ctx, rank"""
SAVED_STAGE_CONSISTENCY = _STAGE + f""", runs AS (SELECT DISTINCT run_id FROM stage_lines),
has AS (
    SELECT run_id, bool_or(relation = 'counts') AS hc, bool_or(relation = 'fold_counts') AS hf
    FROM stage_lines GROUP BY run_id
),
tot AS (
    SELECT run_id, CASE WHEN count(*) = 1 THEN max(n_total) END AS n_total FROM ({_valid('total')}) GROUP BY run_id
),
cv AS ({_valid('counts')}),
sums AS (SELECT run_id, CAST(sum(r) AS BIGINT) AS sum_r FROM cv GROUP BY run_id),
g AS (
    SELECT run_id, gram, sum(a) AS a, sum(b) AS b FROM (
        SELECT run_id, gram, r AS a, 0 AS b FROM cv
        UNION ALL SELECT run_id, gram, 0 AS a, r_fold AS b FROM ({_valid('fold_counts')})
    ) GROUP BY run_id, gram
),
mm AS (SELECT run_id, count(*) FILTER (WHERE a <> b) AS k FROM g GROUP BY run_id)
SELECT runs.run_id, tot.n_total, sums.sum_r, tot.n_total = sums.sum_r AS total_matches,
       CAST(CASE WHEN has.hc AND has.hf THEN coalesce(mm.k, 0) END AS BIGINT) AS fold_mismatch
FROM runs JOIN has USING (run_id) LEFT JOIN tot USING (run_id) LEFT JOIN sums USING (run_id)
LEFT JOIN mm USING (run_id)"""
RESUME_POINTS = """WITH p AS (
    SELECT run_id,
           bool_or(relation = 'counts') AND bool_or(relation = 'total') AS s1,
           bool_or(relation = 'fold_counts') AS s2, bool_or(relation = 'joined') AS s3,
           bool_or(relation = 't_stats') AS s4, bool_or(relation = 'n_stats') AS s5,
           bool_or(relation = 'estimates') AS s6, bool_or(relation = 'scored') AS s7
    FROM stage_lines GROUP BY run_id
), l AS (
    SELECT run_id, CASE WHEN NOT s1 THEN 0 WHEN NOT s2 THEN 1 WHEN NOT s3 THEN 2 WHEN NOT s4 THEN 3
                        WHEN NOT s5 THEN 4 WHEN NOT s6 THEN 5 WHEN NOT s7 THEN 6 ELSE 7 END AS last_step
    FROM p
)
SELECT run_id, CAST(last_step AS INTEGER) AS last_step, CAST(last_step + 1 AS INTEGER) AS next_step FROM l"""

# Query name -> SQL stating its expected result.
BY_QUERY: dict[str, str] = {
    "parse_ngram_records": PARSED_RECORDS,
    "filter_hebrew_records": HEBREW_RECORDS,
    "filter_records_by_alphabet": ALPHABET_RECORDS,
    "assign_folds": RECORD_FOLDS,
    "trigram_counts": TRIGRAM_COUNTS,
    "corpus_size": CORPUS_SIZE,
    "count_by_fold": FOLD_COUNTS,
    "join_fold_counts": JOINED_FOLD_COUNTS,
    "held_out_totals": HELD_OUT_TOTALS,
    "count_of_counts": COUNT_OF_COUNTS,
    "merge_fold_stats": FOLD_STATS,
    "estimate_probability": ESTIMATES,
    "attach_probability": SCORED_TRIGRAMS,
    "split_trigram_words": TRIGRAM_WORDS,
    "malformed_trigrams": MALFORMED_TRIGRAMS,
    "sort_predictions": PREDICTIONS,
    "best_next_word": BEST_NEXT_WORD,
    "shared_contexts": SHARED_CONTEXTS,
    "unestimated_trigrams": UNESTIMATED_TRIGRAMS,
    "corpus_profile": CORPUS_PROFILE,
    "estimate_consistency_check": CONSISTENCY_CHECK,
    "fold_balance_by_file": FOLD_BALANCE_BY_FILE,
    "filter_report_by_file": FILTER_REPORT_BY_FILE,
    "read_corpus_lines": CORPUS_LINES,
    "repeated_corpus_rows": REPEATED_CORPUS_ROWS,
    "corpus_file_validation": FILE_VALIDATION,
    "arrival_order_report": ARRIVAL_ORDER,
    "write_counts_text": COUNTS_TEXT,
    "write_fold_counts_text": FOLD_COUNTS_TEXT,
    "write_predictions_text": PREDICTIONS_TEXT,
    "read_stage_counts": STAGE_COUNTS,
    "read_stage_total": STAGE_TOTAL,
    "read_stage_fold_counts": STAGE_FOLD_COUNTS,
    "read_stage_joined": STAGE_JOINED,
    "read_stage_t_stats": STAGE_T_STATS,
    "read_stage_n_stats": STAGE_N_STATS,
    "read_stage_estimates": STAGE_ESTIMATES,
    "read_stage_scored": STAGE_SCORED,
    "resume_point_by_run": RESUME_POINTS,
    "count_class_calibration": COUNT_CLASS_CALIBRATION,
    "context_fanout": CONTEXT_FANOUT,
    "documents_trigram_records": DOCUMENT_RECORDS,
    "documents_predictions": DOCUMENT_PREDICTIONS,
    "documents_predictions_by_lang": DOCUMENT_PREDICTIONS_BY_LANG,
    "documents_next_word_accuracy": NEXT_WORD_ACCURACY,
    "predictions_by_alphabet": ALPHABET_PREDICTIONS,
    "stage_line_quarantine": STAGE_QUARANTINE,
    "step_join_totals": STEP_JOIN_TOTALS,
    "step_held_out_totals": STEP_HELD_OUT_TOTALS,
    "step_count_of_counts": STEP_COUNT_OF_COUNTS,
    "step_estimates": STEP_ESTIMATES,
    "step_scored": STEP_SCORED,
    "step_sorted_predictions": STEP_SORTED_PREDICTIONS,
    "saved_stage_consistency": SAVED_STAGE_CONSISTENCY,
    "finish_saved_runs": FINISHED_RUNS,
    "full_job_predictions": PREDICTIONS,
    "restart_full_job": PREDICTIONS,
    "incremental_predictions_refresh": PREDICTIONS,
    "step_counts_and_total": TRIGRAM_COUNTS,
    "step_fold_counts": FOLD_COUNTS,
    "streaming_trigram_counts": TRIGRAM_COUNTS,
    "streaming_corpus_size": CORPUS_SIZE,
    "streaming_corpus_store": CORPUS_LINES,
    "incremental_counts_upsert": TRIGRAM_COUNTS,
}
