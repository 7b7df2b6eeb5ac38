-- Runs of legs that each waited for the aircraft of the leg before.
-- Uses: clean_flights
WITH RECURSIVE latest AS (
    SELECT * FROM clean_flights
    WHERE fl_number IS NOT NULL AND crs_dep_time IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY fl_date, airline_code, fl_number, origin, dest)
),
legs AS (
    SELECT
        *,
        CASE WHEN lag(dest) OVER rotation = origin AND delay_due_late_aircraft > 0
            THEN lag(row_id) OVER rotation
        END AS inherits_from
    FROM latest
    WINDOW rotation AS (PARTITION BY fl_date, airline_code, fl_number ORDER BY crs_dep_time, row_id)
),
chains (root_row_id, last_row_id, later_legs, inherited_minutes, last_dest) AS (
    SELECT row_id, row_id, 0::BIGINT, 0::DOUBLE, dest FROM legs WHERE inherits_from IS NULL
    UNION ALL
    SELECT root_row_id, row_id, later_legs + 1, inherited_minutes + delay_due_late_aircraft, dest
    FROM chains JOIN legs ON inherits_from = last_row_id
)
SELECT
    root_row_id, fl_date, airline_code, fl_number, origin AS root_origin, dep_delay AS root_dep_delay,
    later_legs, inherited_minutes, last_dest
FROM chains JOIN legs ON row_id = root_row_id
WHERE later_legs > 0
QUALIFY later_legs = max(later_legs) OVER (PARTITION BY root_row_id)
