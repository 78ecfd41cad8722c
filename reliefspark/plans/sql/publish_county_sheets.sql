SELECT location_id, name, asset_name, count(*)::INT AS row_count, sum(closed_commercial_value) AS closed, sum(open_claimed_value) AS claimed,
  sum(open_unclaimed_value) AS open_unclaimed
FROM ({{county_sheets}}) GROUP BY location_id, name, asset_name
