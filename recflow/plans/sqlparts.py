"""Shared common-table expressions of the reference SQL.

Each query module states what it computes once more as plain SQL over the
raw tables (registered as views under their own names), written for
DuckDB.  Tests run both and compare.  This module holds the building
blocks they share; :func:`compose` adds the blocks a statement needs.
"""

from __future__ import annotations

# name -> (dependencies, body)
FRAGMENTS: dict[str, tuple[tuple[str, ...], str]] = {
    # current ratings: valid rows, latest ts then highest rating per pair
    "cur": ((), """
SELECT user_id, movie_id, rating, ts FROM (
  SELECT user_id, movie_id, rating, ts,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
  FROM ratings
  WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5 AND ts IS NOT NULL) WHERE rn = 1"""),
    "lik": (("cur",), "SELECT user_id, movie_id FROM cur WHERE rating >= 4"),
    "mv": ((), """
SELECT movie_id, title,
       list_filter(list_transform(string_split(coalesce(genres, ''), '|'), lambda x: trim(x)),
                   lambda x: x <> '' AND x <> '(no genres listed)') AS genres
FROM movies"""),
    "lk": ((), """
SELECT movie_id, imdb_id, 'tt' || lpad(imdb_id, CAST(greatest(7, length(imdb_id)) AS INTEGER), '0') AS tconst FROM links"""),
    "tr": (("lk",), r"""
SELECT tconst,
  CASE WHEN regexp_full_match(trim(average_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN TRY_CAST(trim(average_rating) AS DOUBLE) END AS average_rating,
  CASE WHEN regexp_full_match(trim(num_votes), '[0-9]+')
       THEN TRY_CAST(trim(num_votes) AS BIGINT) END AS num_votes
FROM title_ratings WHERE tconst IN (SELECT tconst FROM lk)"""),
    "tb": (("lk",), """
SELECT tconst,
  CASE WHEN regexp_full_match(trim(is_adult), '[0-9]+') THEN TRY_CAST(trim(is_adult) AS INTEGER) END AS is_adult,
  CASE WHEN regexp_full_match(trim(start_year), '[0-9]+') THEN TRY_CAST(trim(start_year) AS INTEGER) END
    AS start_year,
  CASE WHEN regexp_full_match(trim(runtime_minutes), '[0-9]+') THEN TRY_CAST(trim(runtime_minutes) AS INTEGER) END
    AS runtime_minutes
FROM title_basics WHERE tconst IN (SELECT tconst FROM lk)"""),
    "cr": (("lk",), r"""
SELECT tconst, string_split(directors, ',') AS directors FROM crew
WHERE tconst IN (SELECT tconst FROM lk) AND directors IS NOT NULL AND directors <> '\N'"""),
    "pr": (("lk",), """
SELECT tconst, ordering, nconst, category FROM principals
WHERE tconst IN (SELECT tconst FROM lk) AND category IN ('actor', 'actress')"""),
    "ppl": (("pr", "cr"), """
SELECT nconst, primary_name FROM people WHERE nconst IN (
  SELECT nconst FROM pr UNION SELECT unnest(directors) FROM cr)"""),
    "tg": ((), "SELECT user_id, movie_id, tag, ts FROM tags WHERE tag IS NOT NULL"),
    # weighted rating
    "sj": (("mv", "lk", "tr"), """
SELECT m.movie_id, t.average_rating, t.num_votes
FROM mv m JOIN lk l ON m.movie_id = l.movie_id JOIN tr t ON l.tconst = t.tconst
WHERE t.average_rating IS NOT NULL AND t.num_votes IS NOT NULL"""),
    "wst": (("sj",), "SELECT avg(average_rating) AS c, quantile_cont(num_votes, 0.7) AS m FROM sj"),
    "wr": (("sj", "wst"), """
SELECT movie_id, average_rating, num_votes,
  CASE WHEN num_votes + m <> 0
       THEN num_votes / (num_votes + m) * average_rating + m / (num_votes + m) * c END AS weighted_rating,
  c AS mean_rating, m AS vote_quantile
FROM sj, wst"""),
    "gb": (("wr", "mv"), """
SELECT genre, movie_id, weighted_rating,
  CAST(row_number() OVER (PARTITION BY genre ORDER BY round(weighted_rating, 6) DESC NULLS LAST, movie_id)
       AS INTEGER) AS rank
FROM (SELECT DISTINCT unnest(m.genres) AS genre, w.movie_id, w.weighted_rating
      FROM wr w JOIN mv m ON w.movie_id = m.movie_id)"""),
    # liked genre counts and favourite genre
    "gc": (("lik", "mv"), """
SELECT user_id, genre, count(*) AS genre_count FROM (
  SELECT l.user_id, unnest(list_distinct(m.genres)) AS genre FROM lik l JOIN mv m ON l.movie_id = m.movie_id)
GROUP BY user_id, genre"""),
    "fav": (("gc",), """
SELECT user_id, genre AS favorite_genre, genre_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY genre_count DESC, genre) AS rn FROM gc)
WHERE rn = 1"""),
    # user genre profile
    "prof": (("cur", "fav", "gc"), """
SELECT u.user_id, f.favorite_genre, coalesce(d.n, 0) AS genre_diversity,
       coalesce(t.tg, CAST([] AS STRUCT(genre VARCHAR, count BIGINT)[])) AS top_genres
FROM (SELECT DISTINCT user_id FROM cur) u
LEFT JOIN fav f ON f.user_id = u.user_id
LEFT JOIN (SELECT user_id, count(*) AS n FROM gc GROUP BY user_id) d ON d.user_id = u.user_id
LEFT JOIN (SELECT user_id, list({'genre': genre, 'count': genre_count} ORDER BY rn) AS tg
           FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY genre_count DESC, genre) AS rn
                 FROM gc) WHERE rn <= 3 GROUP BY user_id) t ON t.user_id = u.user_id"""),
    # named credits of catalog movies: directors by list position, cast by billing (up to 3)
    "cred": (("lk", "mv", "cr", "pr", "ppl"), """
SELECT lm.movie_id, 'director' AS role, d.pos, p.primary_name
FROM (SELECT l.movie_id, l.tconst FROM lk l JOIN mv m ON l.movie_id = m.movie_id) lm
JOIN (SELECT tconst, unnest(directors) AS nconst, unnest(range(0, len(directors))) AS pos FROM cr) d
  ON lm.tconst = d.tconst
JOIN ppl p ON p.nconst = d.nconst
UNION ALL
SELECT lm.movie_id, 'actor', r.ordering, p.primary_name
FROM (SELECT l.movie_id, l.tconst FROM lk l JOIN mv m ON l.movie_id = m.movie_id) lm
JOIN pr r ON lm.tconst = r.tconst JOIN ppl p ON p.nconst = r.nconst WHERE r.ordering <= 3"""),
    "pers": (("cred",), """
SELECT movie_id,
  coalesce(string_agg(CASE WHEN role = 'director' THEN 'director_' || replace(lower(primary_name), ' ', '') END,
                      ' ' ORDER BY pos, lower(primary_name)), '') AS director_tokens,
  coalesce(string_agg(CASE WHEN role = 'actor' THEN 'actor_' || replace(lower(primary_name), ' ', '') END,
                      ' ' ORDER BY pos, lower(primary_name)), '') AS cast_tokens,
  coalesce(string_agg(CASE WHEN role = 'director' THEN lower(primary_name) END, ', '
                      ORDER BY pos, lower(primary_name)), '') AS director_names,
  coalesce(string_agg(CASE WHEN role = 'actor' THEN lower(primary_name) END, ', '
                      ORDER BY pos, lower(primary_name)), '') AS cast_names
FROM cred WHERE role = 'director' OR pos <= 2 GROUP BY movie_id"""),
    # tag roll-ups per user and per movie
    "trl": (("tg",), """
SELECT kind, id, string_agg(tag, ', ' ORDER BY f, tag) AS tags, count(*) AS tag_count FROM (
  SELECT 'user' AS kind, user_id AS id, tag, min(ts) AS f FROM tg WHERE tag <> '' GROUP BY user_id, tag
  UNION ALL
  SELECT 'movie', movie_id, tag, min(ts) FROM tg WHERE tag <> '' GROUP BY movie_id, tag)
GROUP BY kind, id"""),
    # favourite directors and actors
    "fp": (("lik", "lk", "cr", "pr", "ppl"), """
SELECT user_id, role, rank, name, count FROM (
  SELECT user_id, role, CAST(row_number() OVER (PARTITION BY user_id, role ORDER BY n DESC, primary_name)
         AS INTEGER) AS rank, primary_name AS name, n AS count
  FROM (SELECT k.user_id, c.role, c.primary_name, count(*) AS n
        FROM lik k JOIN (
          SELECT l.movie_id, 'director' AS role, p.primary_name
          FROM (SELECT tconst, unnest(directors) AS nconst FROM cr) d
          JOIN ppl p ON p.nconst = d.nconst JOIN lk l ON l.tconst = d.tconst
          UNION ALL
          SELECT l.movie_id, 'actor', p.primary_name
          FROM pr r JOIN ppl p ON p.nconst = r.nconst JOIN lk l ON l.tconst = r.tconst
          WHERE r.ordering <= 3) c ON k.movie_id = c.movie_id
        GROUP BY k.user_id, c.role, c.primary_name))
WHERE (role = 'director' AND rank <= 3) OR (role = 'actor' AND rank <= 5)"""),
    # ranker features
    "uf": (("cur", "fav", "gc"), """
SELECT s.user_id, s.a AS user_avg_rating, s.n AS user_rating_count, s.sd AS user_rating_stddev,
       f.favorite_genre, coalesce(d.n, 0) AS user_genre_diversity
FROM (SELECT user_id, avg(rating) AS a, count(*) AS n, coalesce(stddev_samp(rating), 0) AS sd
      FROM cur GROUP BY user_id) s
LEFT JOIN fav f ON f.user_id = s.user_id
LEFT JOIN (SELECT user_id, count(*) AS n FROM gc GROUP BY user_id) d ON d.user_id = s.user_id"""),
    "mf0": (("lk", "mv", "tr", "wr", "tb", "tg", "cur"), """
SELECT l.movie_id,
  CAST(t.average_rating AS DOUBLE) AS average_rating, CAST(t.num_votes AS DOUBLE) AS num_votes,
  CAST(w.weighted_rating AS DOUBLE) AS weighted_rating, CAST(b.is_adult AS DOUBLE) AS is_adult,
  CAST(b.start_year AS DOUBLE) AS start_year, CAST(b.runtime_minutes AS DOUBLE) AS runtime_minutes,
  CAST(coalesce(tc.n, 0) AS DOUBLE) AS movie_tag_count, CAST(coalesce(tc.n, 0) > 0 AS DOUBLE) AS movie_has_tags,
  CAST(pc.n AS DOUBLE) AS movie_popularity,
  CAST(len(coalesce(m.genres, [])) AS DOUBLE) AS movie_genre_count,
  CAST(len(coalesce(m.genres, [])) = 1 AS DOUBLE) AS is_single_genre,
  CAST(list_contains(coalesce(m.genres, []), 'Drama') AS DOUBLE) AS has_genre_drama,
  CAST(list_contains(coalesce(m.genres, []), 'Comedy') AS DOUBLE) AS has_genre_comedy,
  CAST(list_contains(coalesce(m.genres, []), 'Action') AS DOUBLE) AS has_genre_action,
  CAST(list_contains(coalesce(m.genres, []), 'Romance') AS DOUBLE) AS has_genre_romance,
  CAST(list_contains(coalesce(m.genres, []), 'Thriller') AS DOUBLE) AS has_genre_thriller
FROM lk l
LEFT JOIN mv m ON m.movie_id = l.movie_id
LEFT JOIN tr t ON t.tconst = l.tconst
LEFT JOIN wr w ON w.movie_id = l.movie_id
LEFT JOIN tb b ON b.tconst = l.tconst
LEFT JOIN (SELECT movie_id, count(*) AS n FROM tg GROUP BY movie_id) tc ON tc.movie_id = l.movie_id
LEFT JOIN (SELECT movie_id, count(*) AS n FROM cur GROUP BY movie_id) pc ON pc.movie_id = l.movie_id"""),
    "mf": (("mf0",), """
SELECT movie_id,
  coalesce(average_rating, (SELECT avg(average_rating) FROM mf0)) AS average_rating,
  coalesce(num_votes, 0) AS num_votes,
  coalesce(weighted_rating, (SELECT avg(weighted_rating) FROM mf0)) AS weighted_rating,
  coalesce(is_adult, 0) AS is_adult, coalesce(start_year, 2000) AS start_year,
  coalesce(runtime_minutes, 90) AS runtime_minutes, movie_tag_count, movie_has_tags,
  coalesce(movie_popularity, 1) AS movie_popularity, movie_genre_count, is_single_genre,
  has_genre_drama, has_genre_comedy, has_genre_action, has_genre_romance, has_genre_thriller
FROM mf0"""),
    # text descriptions
    "ql": (("wr",), """
SELECT movie_id, concat_ws(' ',
  CASE WHEN average_rating >= 8 THEN 'highly rated' WHEN average_rating >= 7 THEN 'well rated'
       WHEN average_rating > 0 AND average_rating <= 5 THEN 'low rated' END,
  CASE WHEN num_votes > 100000 THEN 'very popular' WHEN num_votes > 25000 THEN 'popular'
       WHEN num_votes > 5000 THEN 'known' END) AS labels
FROM wr"""),
    "ut": (("prof", "trl", "fp"), """
SELECT user_id, CASE WHEN t = '' THEN 'General movie viewer' ELSE t END AS text FROM (
  SELECT p.user_id, concat_ws('. ',
    CASE WHEN p.favorite_genre IS NOT NULL THEN 'Prefers ' || p.favorite_genre END,
    CASE WHEN p.genre_diversity > 5 THEN 'enjoys many genres'
         WHEN p.genre_diversity <= 2 THEN 'focused on specific genres' END,
    CASE WHEN len(p.top_genres) >= 2
         THEN 'also likes ' || array_to_string(list_transform(p.top_genres, lambda s: s.genre), ', ') END,
    CASE WHEN coalesce(u.tags, '') <> '' THEN 'Interests: ' || u.tags END,
    CASE WHEN coalesce(d.names, '') <> '' THEN 'likes directors: ' || d.names END,
    CASE WHEN coalesce(a.names, '') <> '' THEN 'likes actors: ' || a.names END) AS t
  FROM prof p
  LEFT JOIN (SELECT id AS user_id, tags FROM trl WHERE kind = 'user') u ON u.user_id = p.user_id
  LEFT JOIN (SELECT user_id, string_agg(name, ', ' ORDER BY rank) AS names FROM fp WHERE role = 'director'
             GROUP BY user_id) d ON d.user_id = p.user_id
  LEFT JOIN (SELECT user_id, string_agg(name, ', ' ORDER BY rank) AS names FROM fp WHERE role = 'actor'
             GROUP BY user_id) a ON a.user_id = p.user_id)"""),
    "mt": (("mv", "pers", "cred", "ql", "trl"), """
SELECT m.movie_id, concat_ws('. ',
  CASE WHEN len(m.genres) > 0 THEN array_to_string(m.genres, ', ') END,
  CASE WHEN coalesce(p.director_names, '') <> '' THEN 'directed by ' || p.director_names END,
  CASE WHEN coalesce(s.stars, '') <> '' THEN 'starring ' || s.stars END,
  CASE WHEN coalesce(q.labels, '') <> '' THEN q.labels END,
  CASE WHEN coalesce(t.tags, '') <> '' THEN 'tags: ' || t.tags END) AS text
FROM mv m
LEFT JOIN pers p ON p.movie_id = m.movie_id
LEFT JOIN (SELECT movie_id, string_agg(lower(primary_name), ', ' ORDER BY pos, lower(primary_name)) AS stars
           FROM cred WHERE role = 'actor' GROUP BY movie_id) s ON s.movie_id = m.movie_id
LEFT JOIN ql q ON q.movie_id = m.movie_id
LEFT JOIN (SELECT id AS movie_id, tags FROM trl WHERE kind = 'movie') t ON t.movie_id = m.movie_id"""),
    "docs": (("pers", "trl"), r"""
SELECT m.movie_id,
  regexp_replace(trim(concat_ws(' ', replace(lower(coalesce(m.genres, '')), '|', ' '),
                                replace(coalesce(t.tags, ''), ' ', '_'),
                                coalesce(p.director_tokens, ''), coalesce(p.cast_tokens, ''))),
                 '\s+', ' ', 'g') AS token_doc,
  regexp_replace(trim(concat_ws(' ', replace(lower(coalesce(m.genres, '')), '|', ' '), coalesce(t.tags, ''),
                                coalesce(p.director_names, ''), coalesce(p.cast_names, ''))),
                 '\s+', ' ', 'g') AS natural_doc
FROM movies m
LEFT JOIN (SELECT id AS movie_id, tags FROM trl WHERE kind = 'movie') t ON t.movie_id = m.movie_id
LEFT JOIN pers p ON p.movie_id = m.movie_id"""),
    # candidate pairs: every rater and the unknown user 0 with the 20 best movies by weighted rating
    "pairs": (("cur", "wr"), """
SELECT u.user_id, t.movie_id
FROM (SELECT DISTINCT user_id FROM cur UNION SELECT 0) u,
     (SELECT movie_id FROM wr ORDER BY round(weighted_rating, 6) DESC NULLS LAST, movie_id LIMIT 20) t"""),
}


def _order(names: tuple[str, ...]) -> list[str]:
    out: list[str] = []

    def visit(n: str) -> None:
        if n in out:
            return
        for d in FRAGMENTS[n][0]:
            visit(d)
        out.append(n)

    for n in names:
        visit(n)
    return out


def compose(final: str, *needs: str, extra: dict[str, str] | None = None) -> str:
    """``WITH`` the fragments ``needs`` (and their dependencies), then ``final``.

    ``extra`` adds statement-specific CTEs after the shared ones, in order.
    """
    parts = [f"{n} AS ({FRAGMENTS[n][1].strip()})" for n in _order(needs)]
    for n, body in (extra or {}).items():
        parts.append(f"{n} AS ({body.strip()})")
    head = ("WITH " + ",\n".join(parts) + "\n") if parts else ""
    return head + final.strip()
