-- Live rows plus history rows whose key no live row holds; NULL-keyed history rows always go in.
heads_history AS (SELECT ORDINE, newnew, NAZIONE_DES FROM heads_clean WHERE archive = 'storico_2023_2025.zip'),
heads_merged AS (
  SELECT ORDINE, newnew, NAZIONE_DES FROM heads_live
  UNION ALL
  SELECT ORDINE, newnew, NAZIONE_DES FROM heads_history h
  WHERE NOT (h.ORDINE IS NOT NULL)
     OR NOT EXISTS (SELECT 1 FROM heads_live l WHERE l.ORDINE = h.ORDINE)),
