-- Totals of the whole cube.
-- uses: cube_slice_overview
SELECT * EXCLUDE (slice) FROM cube_slice_overview WHERE slice = 'all'
