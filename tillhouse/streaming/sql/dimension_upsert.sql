-- uses: dimension_cells
SELECT * FROM dimension_cells
