-- The crossings among the changes that no earlier arrival has overtaken.
WITH applied AS (
    SELECT * FROM stay_change this
    WHERE NOT EXISTS (
        FROM stay_change other
        WHERE other.allocation_id = this.allocation_id AND other.change_id < this.change_id
          AND other.changed_at > this.changed_at
    )
)
SELECT * FROM (WITH stay_change AS (SELECT * FROM applied) SELECT * FROM {long_stay_crossings})
