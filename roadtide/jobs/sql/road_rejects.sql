SELECT ogc_fid, osm_id, highway, coalesce(fault, 'outside') AS reason
FROM major_lines JOIN decoded_lines USING (ogc_fid)
WHERE ogc_fid NOT IN (SELECT id FROM roads)
