"""DuckDB reference queries for the ``chat`` jobs."""

REPAIR_TEXT = """
SELECT DISTINCT message_id,
    body.replace('MaÃ¯s', 'Mais').replace('maÃ¯s', 'mais')
        .replace('tempÃ©rature', 'temperature').replace('rÃ©colte', 'recolte') AS repaired,
    repaired IS DISTINCT FROM body AS changed
FROM chat_messages
"""


def _term_counts(documents: str, id_column: str, text_column: str) -> str:
    return rf"""(
    SELECT {id_column}, term, count(*) AS term_count
    FROM (SELECT {id_column}, unnest(regexp_extract_all(lower({text_column}), '[\pL\pN_][\pL\pN_]+')) AS term
          FROM {documents})
    GROUP BY ALL)"""


def _tfidf_weight(id_column: str) -> str:
    return f"term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY {id_column}))"


_WITH_VOCABULARY = f"""
WITH corpus AS (SELECT * FROM utterances WHERE intent IS NOT NULL),
counts AS {_term_counts("corpus", "utterance_id", "question")},
vocabulary AS (
    SELECT term, count(*) AS doc_count,
        ln((1 + (SELECT count(*) FROM corpus)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term)
"""

TFIDF = f"""{_WITH_VOCABULARY}
SELECT utterance_id, term, term_count, doc_count, idf, {_tfidf_weight("utterance_id")} AS weight
FROM counts JOIN vocabulary USING (term)
"""

TFIDF_MESSAGES = f"""{_WITH_VOCABULARY}
SELECT message_id, term, term_count, {_tfidf_weight("message_id")} AS weight
FROM {_term_counts("(SELECT DISTINCT * FROM chat_messages)", "message_id", "body")}
JOIN vocabulary USING (term)
"""

# The chat transcript, excluding the intent and reply columns.
CHAT_TURNS = """
SELECT message_id, session_id, row_number() OVER sent::INT AS turn_no, is_quit
FROM (SELECT DISTINCT *, coalesce(lower(body) = 'quit', false) AS is_quit FROM chat_messages)
WINDOW sent AS (PARTITION BY session_id ORDER BY sent_at, message_id)
QUALIFY sum(is_quit::INT) OVER sent = is_quit::INT
"""
