SELECT year, carrier, source, target, source_index, target_index, miles AS value, weight,
       source <> target AND (year, carrier, target, source) IN (SELECT (year, carrier, source, target) FROM routes)
           AS reverse_dropped
FROM links
