-- Live rows plus history rows whose key no live row holds; NULL-keyed history rows always go in.
moves_history AS (SELECT SKU, MAGAZZINO, DATA_MOVIMENTO, DOCUMENTO, NOMEFILE, ID, QTA, MOVIMENTO, TIPO, DESCRIZIONE_MOVIMENTO, CLASSIFICAZIONE, DESCRIZIONE_TIPO FROM movements_enriched WHERE archive = 'storico_2023_2025.zip'),
moves_merged AS (
  SELECT SKU, MAGAZZINO, DATA_MOVIMENTO, DOCUMENTO, NOMEFILE, ID, QTA, MOVIMENTO, TIPO, DESCRIZIONE_MOVIMENTO, CLASSIFICAZIONE, DESCRIZIONE_TIPO FROM moves_live
  UNION ALL
  SELECT SKU, MAGAZZINO, DATA_MOVIMENTO, DOCUMENTO, NOMEFILE, ID, QTA, MOVIMENTO, TIPO, DESCRIZIONE_MOVIMENTO, CLASSIFICAZIONE, DESCRIZIONE_TIPO FROM moves_history h
  WHERE NOT (h.SKU IS NOT NULL AND h.MAGAZZINO IS NOT NULL AND h.DATA_MOVIMENTO IS NOT NULL AND h.DOCUMENTO IS NOT NULL AND h.NOMEFILE IS NOT NULL AND h.ID IS NOT NULL)
     OR NOT EXISTS (SELECT 1 FROM moves_live l WHERE l.SKU = h.SKU AND l.MAGAZZINO = h.MAGAZZINO AND l.DATA_MOVIMENTO = h.DATA_MOVIMENTO AND l.DOCUMENTO = h.DOCUMENTO AND l.NOMEFILE = h.NOMEFILE AND l.ID = h.ID)),
