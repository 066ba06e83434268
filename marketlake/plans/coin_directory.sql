-- Every stored asset with its selection-list label.
SELECT coin_id, name, name || ' (' || coin_id || ')' AS label FROM coins ORDER BY name, coin_id
