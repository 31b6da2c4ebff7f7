-- uses: product_loan_terms, scheme_loan_terms
SELECT *, true AS is_product FROM product_loan_terms
UNION ALL BY NAME
SELECT *, false AS is_product FROM scheme_loan_terms
