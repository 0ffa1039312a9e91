-- Size class of each item: the first rule of its table whose limits (inclusive) all hold.
WITH
--@ items
done AS (SELECT 1)
SELECT file_name, row_no,
  CASE WHEN TABELLA NOT IN ('A', 'B') THEN 'Tabella sconosciuta'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 3900 AND sides[1] <= 7 AND sides[2] <= 25 AND sides[3] <= 35 THEN 'Pacco piccolo 1'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 3900 AND sides[1] <= 9 AND sides[2] <= 25 AND sides[3] <= 35 THEN 'Pacco piccolo 2'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 3900 AND sides[1] <= 12 AND sides[2] <= 25 AND sides[3] <= 35 THEN 'Pacco piccolo 3'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 11900 AND sides[1] <= 6 AND sides[2] <= 30 AND sides[3] <= 40 THEN 'Pacco medio 1'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 11900 AND sides[1] <= 20 AND sides[2] <= 30 AND sides[3] <= 40 THEN 'Pacco medio 2'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 11900 AND sides[1] <= 10 AND sides[2] <= 34 AND sides[3] <= 45 THEN 'Pacco grande 1'
       WHEN TABELLA = 'B' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 11900 AND sides[1] <= 26 AND sides[2] <= 34 AND sides[3] <= 45 THEN 'Pacco grande 2'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 100 AND sides[1] <= 2.5 AND sides[2] <= 23 AND sides[3] <= 33 THEN 'Busta leggera'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 460 AND sides[1] <= 2.5 AND sides[2] <= 23 AND sides[3] <= 33 THEN 'Busta standard'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 960 AND sides[1] <= 4 AND sides[2] <= 23 AND sides[3] <= 33 THEN 'Busta grande'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 960 AND sides[1] <= 6 AND sides[2] <= 23 AND sides[3] <= 33 THEN 'Busta extra large'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 3900 AND sides[1] <= 12 AND sides[2] <= 25 AND sides[3] <= 35 AND volumetric_g <= 2100 THEN 'Pacco piccolo'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 11900 AND sides[1] <= 26 AND sides[2] <= 34 AND sides[3] <= 45 AND volumetric_g <= 7960 THEN 'Pacco standard'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 1760 AND sides[1] <= 46 AND sides[2] <= 46 AND sides[3] <= 61 AND volumetric_g <= 25820 THEN 'Fuori misura piccolo'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 15000 AND sides[1] <= 60 AND sides[2] <= 60 AND sides[3] <= 101 AND volumetric_g <= 72720 THEN 'Fuori misura standard leggero'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 23000 AND sides[1] <= 60 AND sides[2] <= 60 AND sides[3] <= 101 AND volumetric_g <= 72720 THEN 'Fuori misura standard pesante'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 23000 AND sides[1] <= 60 AND sides[2] <= 60 AND sides[3] <= 120 AND volumetric_g <= 86400 THEN 'Fuori misura standard grande'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 23000 AND sides[1] <= 60 AND sides[2] <= 60 AND sides[3] <= 120 AND volumetric_g <= 126000 THEN 'Fuori misura ingombrante'
       WHEN TABELLA = 'A' AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND billable_g <= 31500 AND volumetric_g <= 126000 THEN 'Fuori misura pesante'
       ELSE 'Tipo ' || TABELLA || ' - Fuori range / Non classificato' END AS CLASSE
FROM billable
