-- Article text with the 30 HTML entities decoded in one left-to-right pass.
SELECT id, CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(name, '&[#A-Za-z0-9]+;|[^&]+|&'), lambda t: CASE t
              WHEN '&quot;' THEN '''' WHEN '&#34;' THEN '''' WHEN '&#39;' THEN '''' WHEN '&apos;' THEN ''''
              WHEN '&amp;' THEN '&' WHEN '&#38;' THEN '&'
              WHEN '&lt;' THEN '<' WHEN '&#60;' THEN '<'
              WHEN '&gt;' THEN '>' WHEN '&#62;' THEN '>'
              WHEN '&agrave;' THEN 'à' WHEN '&egrave;' THEN 'è' WHEN '&eacute;' THEN 'é'
              WHEN '&igrave;' THEN 'ì' WHEN '&ograve;' THEN 'ò' WHEN '&ugrave;' THEN 'ù'
              WHEN '&Agrave;' THEN 'À' WHEN '&Egrave;' THEN 'È' WHEN '&Eacute;' THEN 'É'
              WHEN '&Igrave;' THEN 'Ì' WHEN '&Ograve;' THEN 'Ò' WHEN '&Ugrave;' THEN 'Ù'
              WHEN '&nbsp;' THEN ' ' WHEN '&#160;' THEN ' '
              WHEN '&euro;' THEN '€' WHEN '&#8364;' THEN '€'
              WHEN '&copy;' THEN '©' WHEN '&reg;' THEN '®'
              WHEN '&ndash;' THEN '-' WHEN '&#8211;' THEN '-'
              ELSE t END), '') END AS name, CASE WHEN description IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(description, '&[#A-Za-z0-9]+;|[^&]+|&'), lambda t: CASE t
              WHEN '&quot;' THEN '''' WHEN '&#34;' THEN '''' WHEN '&#39;' THEN '''' WHEN '&apos;' THEN ''''
              WHEN '&amp;' THEN '&' WHEN '&#38;' THEN '&'
              WHEN '&lt;' THEN '<' WHEN '&#60;' THEN '<'
              WHEN '&gt;' THEN '>' WHEN '&#62;' THEN '>'
              WHEN '&agrave;' THEN 'à' WHEN '&egrave;' THEN 'è' WHEN '&eacute;' THEN 'é'
              WHEN '&igrave;' THEN 'ì' WHEN '&ograve;' THEN 'ò' WHEN '&ugrave;' THEN 'ù'
              WHEN '&Agrave;' THEN 'À' WHEN '&Egrave;' THEN 'È' WHEN '&Eacute;' THEN 'É'
              WHEN '&Igrave;' THEN 'Ì' WHEN '&Ograve;' THEN 'Ò' WHEN '&Ugrave;' THEN 'Ù'
              WHEN '&nbsp;' THEN ' ' WHEN '&#160;' THEN ' '
              WHEN '&euro;' THEN '€' WHEN '&#8364;' THEN '€'
              WHEN '&copy;' THEN '©' WHEN '&reg;' THEN '®'
              WHEN '&ndash;' THEN '-' WHEN '&#8211;' THEN '-'
              ELSE t END), '') END AS description,
       CASE WHEN short_description IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(short_description, '&[#A-Za-z0-9]+;|[^&]+|&'), lambda t: CASE t
              WHEN '&quot;' THEN '''' WHEN '&#34;' THEN '''' WHEN '&#39;' THEN '''' WHEN '&apos;' THEN ''''
              WHEN '&amp;' THEN '&' WHEN '&#38;' THEN '&'
              WHEN '&lt;' THEN '<' WHEN '&#60;' THEN '<'
              WHEN '&gt;' THEN '>' WHEN '&#62;' THEN '>'
              WHEN '&agrave;' THEN 'à' WHEN '&egrave;' THEN 'è' WHEN '&eacute;' THEN 'é'
              WHEN '&igrave;' THEN 'ì' WHEN '&ograve;' THEN 'ò' WHEN '&ugrave;' THEN 'ù'
              WHEN '&Agrave;' THEN 'À' WHEN '&Egrave;' THEN 'È' WHEN '&Eacute;' THEN 'É'
              WHEN '&Igrave;' THEN 'Ì' WHEN '&Ograve;' THEN 'Ò' WHEN '&Ugrave;' THEN 'Ù'
              WHEN '&nbsp;' THEN ' ' WHEN '&#160;' THEN ' '
              WHEN '&euro;' THEN '€' WHEN '&#8364;' THEN '€'
              WHEN '&copy;' THEN '©' WHEN '&reg;' THEN '®'
              WHEN '&ndash;' THEN '-' WHEN '&#8211;' THEN '-'
              ELSE t END), '') END AS short_description
FROM article_rows
