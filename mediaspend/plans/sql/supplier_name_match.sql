WITH properties AS (
  SELECT DISTINCT lower(trim(media_property, ' ')) AS property FROM verification_daily WHERE media_property IS NOT NULL
), sites AS (
  SELECT DISTINCT lower(trim(site, ' ')) AS site FROM adserver_daily WHERE site IS NOT NULL
), pairs AS (
  SELECT property, site, levenshtein(property, site)::INT AS distance FROM properties, sites
), ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY property ORDER BY distance) AS of_property,
    rank() OVER (PARTITION BY site ORDER BY distance) AS of_site,
    count(*) OVER (PARTITION BY property, distance) AS property_ties,
    count(*) OVER (PARTITION BY site, distance) AS site_ties
  FROM pairs
), matches AS (
  SELECT * FROM ranked
  WHERE of_property = 1 AND of_site = 1 AND property_ties = 1 AND site_ties = 1
    AND 2 * distance <= greatest(length(property), length(site))
)
SELECT p.property, m.site, m.distance FROM properties p LEFT JOIN matches m USING (property)
