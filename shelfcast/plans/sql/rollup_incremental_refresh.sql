-- uses: revised_rollup
SELECT lvl, id, day, old_units, new_units FROM revised_rollup WHERE old_units <> new_units
