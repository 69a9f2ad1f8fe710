SELECT level_1, level_2, level_3 FROM (SELECT {{_headline_figures}} FROM ({{filter_facets}}))
