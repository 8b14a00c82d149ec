-- uses: detect_doors, collision_doors
SELECT 'ir' AS detector, run_id, t_us FROM detect_doors
UNION ALL
SELECT 'collision', run_id, t_us FROM collision_doors WHERE new_door
