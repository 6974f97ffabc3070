-- Training class folders in code-point order, numbered from 0.
WITH f AS (SELECT string_split(path, '/') AS parts FROM photo_files),
names AS (SELECT DISTINCT parts[-2] AS class_name FROM f
          WHERE parts[-3] = 'train' AND NOT (parts[-1] LIKE '.%' OR parts[-1] LIKE '\_%' ESCAPE '\'))
SELECT (row_number() OVER (ORDER BY class_name) - 1)::INTEGER AS label, class_name FROM names
