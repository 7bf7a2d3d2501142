"""DuckDB SQL for byte-pair encoding. Each task runs these statements on its own partition."""

# All token pairs that concatenate to another token. The merged token's id is also the rank of the merge.
CREATE_MERGE_TABLE = """
CREATE TABLE merges AS
WITH splits AS (
    SELECT id, hex[:2 * cut] AS head, hex[2 * cut + 1:] AS tail
    FROM (SELECT id, hex, unnest(range(1, length(hex) // 2)) AS cut FROM tokens)
)
SELECT heads.id AS token, tails.id AS following, splits.id AS merged
FROM splits JOIN tokens heads ON heads.hex = head JOIN tokens tails ON tails.hex = tail
"""

# The input has one row per token position, including the next token. Each iteration merges the leftmost lowest-rank
# pair in every word. A word with no pair in the merge table is done and drops out of the recursion.
APPLY_MERGES = """
WITH RECURSIVE steps(word, place, token, following, done) AS (
    SELECT word, place, token, following, false FROM symbols
    UNION ALL
    (
        WITH unfinished AS MATERIALIZED (FROM steps WHERE NOT done),
        least AS (
            SELECT word, min((merged::BIGINT << 32) + place) AS pick
            FROM unfinished JOIN merges USING (token, following)
            GROUP BY word
        ),
        picks AS (SELECT word, (pick >> 32)::INTEGER AS merged, (pick & 4294967295)::INTEGER AS spot FROM least)
        SELECT
            word,
            CASE WHEN place > spot THEN place - 1 ELSE place END,
            CASE WHEN place = spot + 1 THEN merged ELSE token END,
            CASE WHEN place = spot - 1 THEN merged ELSE following END,
            spot IS NULL
        FROM unfinished LEFT JOIN picks USING (word)
        WHERE place IS DISTINCT FROM spot
    )
)
SELECT word, place, token FROM steps WHERE done
"""

# Variant for long words, which would otherwise take one iteration per byte. BPE merges each occurrence of the
# lowest-rank pair from left to right (at every other position in a run like "aaaa"), unless a merge creates a pair of
# lower rank. So one iteration merges all occurrences up to and including the first where that could happen.
APPLY_MERGES_TO_LONG_WORDS = """
WITH RECURSIVE steps(word, place, token, done) AS (
    SELECT word, place, token, false FROM symbols
    UNION ALL
    (
        WITH pairs AS (
            SELECT word, place, token, lead(token) OVER along AS following, row_number() OVER along AS number
            FROM steps WHERE NOT done
            WINDOW along AS (PARTITION BY word ORDER BY place)
        ),
        ranked AS (
            SELECT word, place, token, number, merged, min(merged) OVER (PARTITION BY word) AS least
            FROM pairs LEFT JOIN merges USING (token, following)
        ),
        runs AS (
            SELECT *, number - max(if(merged = least, 0, number)) OVER along AS in_run
            FROM ranked
            WINDOW along AS (PARTITION BY word ORDER BY place)
        ),
        chosen AS (
            SELECT
                word, place, token, least, number,
                in_run % 2 = 1 AS opens,
                if(lag(in_run, 2) OVER along % 2 = 1, least, lag(token) OVER along) AS preceding,
                lead(token, 2) OVER along AS following
            FROM runs
            WINDOW along AS (PARTITION BY word ORDER BY place)
        ),
        limited AS (
            SELECT
                chosen.*,
                opens AND number <= coalesce(
                    min(number) FILTER (opens AND (before.merged < least OR after.merged < least))
                        OVER (PARTITION BY word),
                    number
                ) AS contracts
            FROM chosen
            LEFT JOIN merges before ON before.token = chosen.preceding AND before.following = least
            LEFT JOIN merges after ON after.token = least AND after.following = chosen.following
        )
        SELECT word, place, if(contracts, least, token), least IS NULL
        FROM limited
        QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY place)
    )
)
SELECT word, place, token FROM steps WHERE done
"""

# No aggregate concatenates binary values, so the tokens are concatenated as hex strings.
DECODE = """
SELECT text, unhex(string_agg(hex, '' ORDER BY place)) AS bytes, count(*) AS n_known
FROM encoded JOIN tokens USING (id)
GROUP BY text
"""
