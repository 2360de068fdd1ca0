-- uses: teammates
WITH RECURSIVE labels (person_id, component_id) USING KEY (person_id) AS (
    SELECT DISTINCT person_id, person_id FROM teammates
    UNION ALL
    SELECT mate, min(changed.component_id)
    FROM labels AS changed JOIN teammates USING (person_id) JOIN recurring.labels AS known ON known.person_id = mate
    WHERE changed.component_id < known.component_id GROUP BY mate
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
