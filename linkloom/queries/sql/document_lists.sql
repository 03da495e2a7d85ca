-- uses: nest_workflows, nest_rights, nest_relations, nest_keywords, nest_contributors, nest_institutions
-- uses: nest_pathways, nest_working_groups, nest_interest_groups
FROM nest_workflows
FULL JOIN nest_rights USING (uuid_rda)
FULL JOIN nest_relations USING (uuid_rda)
FULL JOIN nest_keywords USING (uuid_rda)
FULL JOIN nest_contributors USING (uuid_rda)
FULL JOIN nest_institutions USING (uuid_rda)
FULL JOIN nest_pathways USING (uuid_rda)
FULL JOIN nest_working_groups USING (uuid_rda)
FULL JOIN nest_interest_groups USING (uuid_rda)
