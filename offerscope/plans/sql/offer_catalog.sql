SELECT DISTINCT offer_title, subcategory FROM offer_history
