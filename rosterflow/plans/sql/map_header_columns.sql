WITH header_cells AS (
    SELECT s.source_file, unnest(range(len(cells)))::INTEGER AS column_index,
        unnest(cells) AS header
    FROM sheet_rows s
    JOIN detect_headers h ON h.source_file = s.source_file AND h.header_row = s.source_row
), spelled AS (
    SELECT *, translate(
        lower(regexp_replace(header, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')),
        'áéíóú.', 'aeiou'
    ) AS normalized
    FROM header_cells
    WHERE header IS NOT NULL
), fields (field, synonyms) AS (
    -- The roster fields with their other accepted spellings.
    VALUES
        ('cantidad', ['cant']),
        ('sucursal', []),
        ('direccion', []),
        ('departamento', []),
        ('nombres', ['nombre']),
        ('apellidos', ['apellido']),
        ('posicion', ['cargo', 'cargar']),
        ('sueldo_nominal', ['ingreso bruto', 'sueldo nominal']),
        ('estatus', ['estado', 'categoria servidor']),
        ('genero', ['sexo']),
        ('fecha_contratacion', ['fecha contratacion', 'fecha de contratacion'])
)
SELECT source_file, column_index, header, normalized, field,
    field IS NOT NULL
        AND column_index = min(column_index) OVER (PARTITION BY source_file, field) AS used
FROM spelled
LEFT JOIN fields ON normalized = field OR list_contains(synonyms, normalized)
