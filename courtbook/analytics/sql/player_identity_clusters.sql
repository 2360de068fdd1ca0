WITH RECURSIVE folded AS (
    SELECT person_id, birth_date,
        trim(lower(strip_accents(first_name)), ' ') AS given, trim(lower(strip_accents(last_name)), ' ') AS surname
    FROM players WHERE given != '' AND surname != ''
), differing AS (
    SELECT a.person_id, b.person_id AS twin,
        if(a.given = b.given, a.surname, a.given) AS one, if(a.given = b.given, b.surname, b.given) AS other
    FROM folded AS a JOIN folded AS b USING (birth_date) WHERE a.given = b.given OR a.surname = b.surname
), alike AS (
    SELECT person_id, twin FROM differing WHERE list_bool_or([
        left(one, n) = left(other, n)
            AND (one[n + 2:] IN (other[n + 1:], other[n + 2:]) OR one[n + 1:] = other[n + 2:])
        FOR n IN range(length(one) + 1)
    ])
), linked (person_id, twin) AS (
    SELECT * FROM alike
    UNION SELECT linked.person_id, alike.twin FROM linked JOIN alike ON alike.person_id = linked.twin
)
SELECT person_id, min(twin) AS canonical_person_id, count(*) AS cluster_size
FROM linked GROUP BY person_id HAVING cluster_size > 1
