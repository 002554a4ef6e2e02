SELECT ogc_fid, _ogr_geometry_, osm_id, name, highway, other_tags
FROM raw_lines
WHERE highway IN ('motorway', 'motorway_link', 'trunk', 'primary', 'primary_link',
    'secondary', 'secondary_link', 'tertiary', 'tertiary_link')
