-- One point per specimen with all four measures present, species as label.
SELECT DISTINCT ON (specimen_id) specimen_id,
       [outer_len, outer_wid, inner_len, inner_wid]::DOUBLE[] AS features, species AS label
FROM specimens
WHERE outer_len IS NOT NULL AND outer_wid IS NOT NULL AND inner_len IS NOT NULL AND inner_wid IS NOT NULL
